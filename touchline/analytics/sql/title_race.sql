-- Each team against every rival: is the rival sure to finish ahead of it?
-- uses: league_table
WITH teams AS (
    SELECT competition_id, season_id, team_id, coalesce(league_table.points, 0) AS points, remaining,
        coalesce(league_table.points, 0) + 3 * remaining AS most_points,
        [coalesce(goal_difference, 0), coalesce(goals_for, 0)] AS goals
    FROM (
        SELECT competition_id, season_id, team_id, count(*) FILTER (status IS DISTINCT FROM 'FullTime') AS remaining
        FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM current_matches)
        WHERE home_team_id <> away_team_id
        GROUP BY ALL
    )
    LEFT JOIN league_table USING (competition_id, season_id, team_id)
), judged AS (
    SELECT own.*, max(rival.points) - own.points AS points_behind,
        bool_or(rival.points > own.most_points
            OR own.remaining + rival.remaining = 0 AND rival.points = own.points AND rival.goals > own.goals) AS beaten
    FROM teams AS own JOIN teams AS rival USING (competition_id, season_id)
    GROUP BY own.competition_id, own.season_id, own.team_id, own.points, own.remaining, own.most_points, own.goals
)
SELECT * EXCLUDE (goals, beaten),
    CASE WHEN beaten THEN 'out'
        WHEN count(*) OVER contenders = 1 THEN 'champion'
        WHEN sum(remaining) OVER contenders = 0 THEN 'shared'
        ELSE 'open' END AS state
FROM judged
WINDOW contenders AS (PARTITION BY competition_id, season_id, beaten)
