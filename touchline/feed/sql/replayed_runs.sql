-- The outcomes of a dry run of all three endpoints, counted per run.
-- uses: replayed_team_pages
-- with team_responses as: SELECT * FROM replayed_team_pages
-- uses: request_states
SELECT asked.run_id, asked.endpoint, 'replay' AS source,
    CASE WHEN http_status IS NULL THEN 'no_answer' ELSE coalesce(reason, 'ok') END AS outcome, count(*) AS requests,
    CAST(coalesce(sum(strlen(body)) FILTER (http_status IS NOT NULL), 0) AS BIGINT) AS body_bytes
FROM request_states AS asked
LEFT JOIN judged_responses AS got
    ON asked.run_id = got.run_id AND asked.endpoint = got.endpoint AND asked.season_id = got.season_id
    AND asked.team_id IS NOT DISTINCT FROM got.team_id AND asked.matchweek IS NOT DISTINCT FROM got.matchweek
GROUP BY ALL
