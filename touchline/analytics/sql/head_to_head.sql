-- The record between every two teams that have met.
-- uses: result_sides
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings, count(*) FILTER (scored > conceded) AS a_wins,
    count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS b_wins,
    CAST(sum(scored) AS BIGINT) AS a_goals, CAST(sum(conceded) AS BIGINT) AS b_goals,
    min(season_id) AS first_season, max(season_id) AS last_season
FROM result_sides
WHERE team_id < opponent_id
GROUP BY ALL
