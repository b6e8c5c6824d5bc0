-- Each side of every result that was ever current, with the time its match was next loaded.
-- uses: match_loads
SELECT competition_id, season_id, loaded_at, replaced_at, team_id, margin, [0, 1, 3][sign(margin) + 2] AS earned
FROM (
    SELECT *, unnest([home_team_id, away_team_id]) AS team_id,
        unnest([home_score - away_score, away_score - home_score]) AS margin
    FROM (
        SELECT *, lead(loaded_at, 1, 'infinity') OVER (PARTITION BY match_id,
            season_id ORDER BY loaded_at) AS replaced_at
        FROM match_loads
    )
    WHERE status = 'FullTime' AND home_score >= 0 AND away_score >= 0 AND home_team_id <> away_team_id
)
