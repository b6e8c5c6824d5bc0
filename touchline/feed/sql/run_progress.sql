-- The requests of each run and endpoint by state.
-- uses: request_states
SELECT run_id, endpoint, count(*) AS expected, count(*) FILTER (state = 'done') AS done,
    count(*) FILTER (state = 'failed') AS failed, count(*) FILTER (state = 'missing') AS missing
FROM request_states
GROUP BY ALL
