-- The fields and JSON types of the records.
-- uses: page_records
SELECT endpoint, field,
    CASE json_type(r, '$."' || field || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(json_keys(r)) AS field FROM page_records)
GROUP BY ALL
