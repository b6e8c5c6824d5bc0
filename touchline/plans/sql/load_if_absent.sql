-- The first write stores the loads before 2026, and the second changes nothing.
SELECT unnest([1, 2]) AS attempt, unnest(['written', 'refused']) AS outcome,
    unnest([count(*), (SELECT count(*) FROM raw_matches)]) AS rows_offered,
    count(*) AS rows_stored, max(loaded_at) AS last_loaded_at
FROM raw_matches
WHERE loaded_at < '2026-01-01'
