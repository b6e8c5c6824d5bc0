-- The failed responses.
-- uses: judged_responses
SELECT endpoint, run_id, season_id, team_id, matchweek, reason, http_status, error, fetched_at
FROM judged_responses
WHERE reason IS NOT NULL
