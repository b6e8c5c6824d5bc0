-- Every expected request, and whether it is done, failed or missing.
-- uses: request_grid, squad_requests
SELECT asked.run_id, asked.endpoint, asked.season_id, asked.team_id, asked.matchweek,
    CASE WHEN got.run_id IS NULL THEN 'missing' WHEN reason IS NULL THEN 'done' ELSE 'failed' END AS state
FROM (SELECT * FROM request_grid UNION ALL BY NAME SELECT 'squads' AS endpoint, * FROM squad_requests) AS asked
LEFT JOIN judged_responses AS got
    ON asked.run_id = got.run_id AND asked.endpoint = got.endpoint AND asked.season_id = got.season_id
    AND asked.team_id IS NOT DISTINCT FROM got.team_id AND asked.matchweek IS NOT DISTINCT FROM got.matchweek
