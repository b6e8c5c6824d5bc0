-- Each element of a good page's array of records.
-- uses: judged_responses
SELECT * EXCLUDE (body, page), page ->> '$.team.name' AS page_team,
    unnest(CASE endpoint WHEN 'squads' THEN json_extract(page, '$.players[*]')
        ELSE json_extract(page, '$.data[*]') END) AS r
FROM judged_responses
