-- Teams with at least a thousandth of the raw player rows.
SELECT team_id, count(*) AS row_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM raw_players
WHERE team_id IS NOT NULL
GROUP BY team_id
QUALIFY row_estimate * 1000 >= total_rows
