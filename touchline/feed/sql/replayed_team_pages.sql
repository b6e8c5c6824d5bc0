-- The answer to each team request of a dry run. One that was never recorded has no status, and so fails.
-- uses: request_grid
SELECT run_id, asked.competition_id, season_id, loaded_at, fetched_at, http_status, error, body
FROM request_grid AS asked LEFT JOIN main.team_responses USING (run_id, season_id)
WHERE endpoint = 'teams'
