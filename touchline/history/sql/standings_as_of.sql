-- The results that were current as each month of loading ended.
-- uses: result_periods
SELECT competition_id, season_id, load_month, team_id, count(*) AS played, CAST(sum(earned) AS BIGINT) AS points,
    CAST(sum(margin) AS BIGINT) AS goal_difference
FROM (SELECT DISTINCT competition_id, season_id, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
    FROM raw_matches)
JOIN result_periods USING (competition_id, season_id)
WHERE loaded_at < load_month + INTERVAL 1 MONTH AND replaced_at >= load_month + INTERVAL 1 MONTH
GROUP BY ALL
