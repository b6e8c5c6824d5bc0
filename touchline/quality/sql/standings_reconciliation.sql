-- Games and points by the matches and by the mart.
-- uses: fact_standings
SELECT *, incomplete_rows = 0 AND mart_games = 2 * matches AND mart_points = points_awarded AS balanced
FROM (
    SELECT season_id, CAST(coalesce(COLUMNS(* EXCLUDE (season_id)), 0) AS BIGINT)
    FROM (
        SELECT * FROM (
            SELECT season_id, count(*) AS matches, sum(home_team_points + away_team_points) AS points_awarded
            FROM match_points GROUP BY ALL
        ) FULL JOIN (
            SELECT season_id, count(*) AS mart_rows, count(*) FILTER (total_points IS NULL) AS incomplete_rows,
                sum(total_games) AS mart_games, sum(total_points) AS mart_points
            FROM fact_standings GROUP BY ALL
        ) USING (season_id)
    )
)
