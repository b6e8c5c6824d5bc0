-- The counts that the player sketches estimate.
SELECT CASE grouping(nationality, season_id) WHEN 0 THEN 'season_nationality' WHEN 1 THEN 'nationality'
    ELSE 'all' END AS level,
    season_id, nationality, count(*) AS row_count, count(DISTINCT player_id) AS players
FROM raw_players
WHERE player_id IS NOT NULL
GROUP BY ROLLUP (nationality, season_id)
HAVING count(*) > 0
