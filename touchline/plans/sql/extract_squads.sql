-- The raw player rows in the stored pages. Casting a double to an integer rounds half to even.
-- uses: trusted_records
SELECT team_id, season_id, page_team AS team_name, r ->> 'id' AS player_id, r ->> '$.name.display' AS display_name,
    r ->> '$.name.first' AS first_name, r ->> '$.name.last' AS last_name, r ->> 'position' AS "position",
    try_cast(try_cast(r ->> 'shirtNum' AS DOUBLE) AS BIGINT) AS shirt_num,
    r ->> '$.dates.birth' AS birth_date, r ->> '$.dates.joinedClub' AS joined_club,
    r ->> '$.country.country' AS nationality,
    try_cast(r ->> 'height' AS DOUBLE) AS height_cm, try_cast(r ->> 'weight' AS DOUBLE) AS weight_kg,
    r ->> 'preferredFoot' AS preferred_foot,
    CASE r ->> 'loan' WHEN 'true' THEN 1 WHEN 'false' THEN 0
        ELSE try_cast(try_cast(r ->> 'loan' AS DOUBLE) AS BIGINT) END AS is_loan,
    loaded_at, competition_id
FROM trusted_records
WHERE endpoint = 'squads'
