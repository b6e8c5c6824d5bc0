-- Each result from both sides.
-- uses: results
SELECT *,
    ['L', 'D', 'W'][sign(scored - conceded) + 2] AS outcome,
    [0, 1, 3][sign(scored - conceded) + 2] AS earned
FROM (
    SELECT *, 'home' AS venue, home_team_id AS team_id, home_team AS team_name, away_team_id AS opponent_id,
        home_score AS scored, away_score AS conceded, home_score_ht - away_score_ht AS halftime_lead,
        home_redcard - away_redcard AS extra_cards
    FROM results
    UNION ALL
    SELECT *, 'away', away_team_id, away_team, home_team_id,
        away_score, home_score, away_score_ht - home_score_ht, away_redcard - home_redcard
    FROM results
)
