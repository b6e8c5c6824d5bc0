-- Values sent for numeric columns that are no numbers.
-- uses: page_records
SELECT endpoint, column_name, r ->> path AS bad_value, count(*) AS records
FROM page_records
JOIN (VALUES
    ('teams', 'capacity', '$.stadium.capacity'),
    ('squads', 'shirt_num', '$.shirtNum'), ('squads', 'height_cm', '$.height'),
    ('squads', 'weight_kg', '$.weight'), ('squads', 'is_loan', '$.loan'),
    ('matches', 'matchweek', '$.matchWeek'), ('matches', 'attendance', '$.attendance'),
    ('matches', 'home_score_ht', '$.homeTeam.halfTimeScore'), ('matches', 'away_score_ht', '$.awayTeam.halfTimeScore'),
    ('matches', 'home_score', '$.homeTeam.score'), ('matches', 'away_score', '$.awayTeam.score'),
    ('matches', 'home_redcard', '$.homeTeam.redCards'), ('matches', 'away_redcard', '$.awayTeam.redCards')
) AS numeric_columns(endpoint, column_name, path) USING (endpoint)
WHERE bad_value IS NOT NULL AND try_cast(bad_value AS DOUBLE) IS NULL
    AND NOT (column_name = 'is_loan' AND bad_value IN ('true', 'false'))
    AND (column_name NOT IN ('home_score', 'away_score') OR (r ->> 'period') = 'FullTime')
GROUP BY ALL
