-- Keys on more than one row.
-- uses: checked_keys
SELECT model, key_value, count(*) AS n_records
FROM checked_keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
