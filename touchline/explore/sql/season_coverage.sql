-- The seasons of each raw table.
-- uses: raw_loads
SELECT table_name, season_id, count(*) AS row_count, count(DISTINCT competition_id) AS competitions,
    count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_loads
GROUP BY ALL
