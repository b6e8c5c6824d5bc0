-- The outcome of replaying each team and matchweek request.
-- uses: request_grid, judged_responses
SELECT asked.run_id, asked.endpoint, asked.season_id, asked.matchweek,
    CASE WHEN http_status IS NULL THEN 'no_answer' ELSE coalesce(reason, 'ok') END AS outcome, http_status,
    CASE WHEN http_status IS NOT NULL THEN md5(body) END AS body_md5
FROM request_grid AS asked
LEFT JOIN judged_responses AS got
    ON asked.run_id = got.run_id AND asked.endpoint = got.endpoint AND asked.season_id = got.season_id
    AND asked.matchweek IS NOT DISTINCT FROM got.matchweek
