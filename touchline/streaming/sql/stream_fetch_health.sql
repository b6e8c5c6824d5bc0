-- Requests, failures and bytes per endpoint and hour.
-- uses: judged_responses
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests, count(reason) AS failures,
    CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM judged_responses
GROUP BY ALL
