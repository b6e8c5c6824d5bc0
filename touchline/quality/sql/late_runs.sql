-- Seasons of runs that have a newer load in the raw tables.
-- uses: raw_loads
SELECT run_id, competition_id, season_id, fetch_runs.loaded_at, max(stored.loaded_at) AS newest_loaded_at
FROM fetch_runs JOIN (SELECT DISTINCT * FROM raw_loads) AS stored USING (competition_id)
WHERE season_id BETWEEN season_start AND season_end AND stored.loaded_at > fetch_runs.loaded_at
GROUP BY ALL
