-- The rows written and stored by appending the team loads before 2026, then the others.
SELECT 1 AS attempt, count(*) AS rows_written, count(*) AS rows_stored FROM raw_teams WHERE loaded_at < '2026-01-01'
UNION ALL
SELECT 2, count(*) FILTER (loaded_at >= '2026-01-01'), count(*) FROM raw_teams
