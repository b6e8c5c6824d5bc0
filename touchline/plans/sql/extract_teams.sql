-- The raw team rows in the stored pages.
-- uses: trusted_records
SELECT r ->> 'id' AS team_id, season_id, r ->> 'name' AS team_name, r ->> 'shortName' AS short_name,
    r ->> 'abbr' AS abbreviation, r ->> '$.stadium.name' AS stadium_name, r ->> '$.stadium.city' AS city,
    try_cast(try_cast(r ->> '$.stadium.capacity' AS DOUBLE) AS BIGINT) AS capacity,
    r ->> '$.stadium.country' AS country, loaded_at, competition_id
FROM trusted_records
WHERE endpoint = 'teams'
