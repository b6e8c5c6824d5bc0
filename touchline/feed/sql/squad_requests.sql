-- Each run's squad requests.
-- uses: trusted_records
SELECT DISTINCT run_id, season_id, r ->> 'id' AS team_id, competition_id,
    format('/v2/competitions/{}/seasons/{}/teams/{}/squad', competition_id, season_id, r ->> 'id') AS path
FROM trusted_records
WHERE endpoint = 'teams' AND (r ->> 'id') IS NOT NULL
