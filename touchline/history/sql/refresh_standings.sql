-- The records that differ between the start of February 2026 and now.
-- uses: result_periods
SELECT competition_id, season_id, team_id,
    CASE WHEN earlier.played IS NULL THEN 'insert' WHEN later.played IS NULL THEN 'delete' ELSE 'update' END AS change,
    earlier.played AS old_played, later.played AS new_played, earlier.points AS old_points, later.points AS new_points,
    earlier.difference AS old_goal_difference, later.difference AS new_goal_difference
FROM (
    SELECT competition_id, season_id, team_id, count(*) AS played, CAST(sum(earned) AS BIGINT) AS points,
        CAST(sum(margin) AS BIGINT) AS difference
    FROM result_periods WHERE loaded_at < '2026-02-01' AND replaced_at >= '2026-02-01' GROUP BY ALL
) AS earlier
FULL JOIN (
    SELECT competition_id, season_id, team_id, count(*) AS played, CAST(sum(earned) AS BIGINT) AS points,
        CAST(sum(margin) AS BIGINT) AS difference
    FROM result_periods WHERE replaced_at = 'infinity' GROUP BY ALL
) AS later USING (competition_id, season_id, team_id)
WHERE [earlier.played, earlier.points, earlier.difference]
    IS DISTINCT FROM [later.played, later.points, later.difference]
