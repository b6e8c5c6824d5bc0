-- Each league table after each matchweek, summed afresh every time.
-- uses: result_sides
WITH totals AS (
    SELECT competition_id, season_id, week AS matchweek, team_id, count(*) FILTER (so_far) AS played,
        CAST(coalesce(sum(earned) FILTER (so_far), 0) AS BIGINT) AS points,
        CAST(coalesce(sum(scored - conceded) FILTER (so_far), 0) AS BIGINT) AS goal_difference,
        CAST(coalesce(sum(scored) FILTER (so_far), 0) AS BIGINT) AS goals_for
    FROM (
        SELECT * EXCLUDE (matchweek), matchweek <= week AS so_far
        FROM result_sides
        JOIN (SELECT DISTINCT competition_id, season_id, matchweek AS week
            FROM results) USING (competition_id, season_id)
    )
    WHERE so_far IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, CAST(rank() OVER (
            PARTITION BY competition_id, season_id, matchweek ORDER BY points DESC, goal_difference DESC, goals_for DESC
        ) AS INT) AS place
    FROM totals
)
SELECT *, lag(place) OVER (PARTITION BY competition_id, season_id, team_id ORDER BY matchweek) - place AS places_gained
FROM placed
