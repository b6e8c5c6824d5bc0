-- How the raw tables grow by the stored pages.
-- uses: raw_loads, extracted_loads
SELECT table_name, competition_id, season_id, count(*) - count(added) AS rows_before, count(added) AS rows_added,
    count(*) AS rows_after, count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_loaded_at
FROM (SELECT * FROM raw_loads UNION ALL BY NAME SELECT *, true AS added FROM extracted_loads)
GROUP BY ALL
