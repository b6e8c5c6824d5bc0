-- Whether each listed team's squad page came within ten minutes.
-- uses: page_records
SELECT listed.*, squad.fetched_at AS squad_at, squad.fetched_at IS NOT NULL AS arrived
FROM (
    SELECT DISTINCT run_id, season_id, r ->> 'id' AS team_id, fetched_at AS listed_at
    FROM page_records WHERE endpoint = 'teams' AND (r ->> 'id') IS NOT NULL
) AS listed
LEFT JOIN judged_responses AS squad
    ON squad.reason IS NULL AND squad.run_id = listed.run_id AND squad.season_id = listed.season_id
    AND squad.team_id = listed.team_id AND squad.fetched_at BETWEEN listed_at AND listed_at + INTERVAL 10 MINUTE
