-- The type and the filled values of every raw column.
WITH filled AS (
    SELECT 'raw_teams' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_teams) ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL SELECT 'raw_players', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_players) ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL SELECT 'raw_matches', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_matches) ON COLUMNS(* EXCLUDE (row_count)))
)
SELECT filled.table_name, column_name, CAST(ordinal_position AS INT) AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type) END AS data_type,
    row_count, filled.value AS non_null
FROM filled
JOIN information_schema.columns AS declared ON declared.table_name = filled.table_name AND column_name = filled.name
