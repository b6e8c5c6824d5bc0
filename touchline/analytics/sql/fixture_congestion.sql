-- Rests and the busiest thirty days.
-- uses: result_sides
SELECT season_id, team_id, count(*) AS games, CAST(min(rest) AS INT) AS least_rest,
    CAST(sum(rest) AS DOUBLE) / count(rest) AS mean_rest, count(*) FILTER (rest <= 3) AS short_rests,
    max(upcoming) AS busiest_30_days
FROM (
    SELECT season_id, team_id, day - lag(day) OVER games AS rest,
        count(*) OVER (games RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAY FOLLOWING) AS upcoming
    FROM (SELECT *, CAST(kickoff_at AS DATE) AS day FROM result_sides WHERE kickoff_at IS NOT NULL)
    WINDOW games AS (PARTITION BY season_id, team_id ORDER BY day)
)
GROUP BY ALL
