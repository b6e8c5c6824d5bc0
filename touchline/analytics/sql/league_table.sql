-- One ranked row per team, competition and season.
-- uses: result_sides
SELECT *, CAST(rank() OVER (
        PARTITION BY competition_id, season_id ORDER BY points DESC, goal_difference DESC, goals_for DESC
    ) AS INT) AS place
FROM (
    SELECT competition_id, season_id, team_id, first(team_name ORDER BY uses DESC, team_name) AS team_name,
        count(*) AS played, count(*) FILTER (outcome = 'W') AS won, count(*) FILTER (outcome = 'D') AS drawn,
        count(*) FILTER (outcome = 'L') AS lost,
        CAST(sum(scored) AS BIGINT) AS goals_for, CAST(sum(conceded) AS BIGINT) AS goals_against,
        goals_for - goals_against AS goal_difference, 3 * won + drawn AS points
    FROM (SELECT *, count(team_name) OVER (PARTITION BY competition_id, season_id, team_id, team_name) AS uses
        FROM result_sides)
    GROUP BY competition_id, season_id, team_id
)
