-- The raw match rows in the stored pages.
-- uses: trusted_records
SELECT r ->> 'matchId' AS match_id, season_id, n[1] AS matchweek, r ->> 'kickoff' AS kickoff,
    r ->> 'period' AS status, r ->> 'resultType' AS result_type, r ->> 'ground' AS ground,
    r ->> '$.homeTeam.name' AS home_team, r ->> '$.homeTeam.id' AS home_team_id, r ->> '$.homeTeam.abbr' AS home_abbr,
    n[2] AS home_score_ht, CASE WHEN status = 'FullTime' THEN n[3] END AS home_score, n[4] AS home_redcard,
    r ->> '$.awayTeam.name' AS away_team, r ->> '$.awayTeam.id' AS away_team_id, r ->> '$.awayTeam.abbr' AS away_abbr,
    n[5] AS away_score_ht, CASE WHEN status = 'FullTime' THEN n[6] END AS away_score, n[7] AS away_redcard,
    n[8] AS attendance, loaded_at, competition_id
FROM (
    SELECT *, [try_cast(try_cast(leaf AS DOUBLE) AS BIGINT) FOR leaf IN json_extract_string(r, [
        '$.matchWeek', '$.homeTeam.halfTimeScore', '$.homeTeam.score', '$.homeTeam.redCards',
        '$.awayTeam.halfTimeScore', '$.awayTeam.score', '$.awayTeam.redCards', '$.attendance'
    ])] AS n
    FROM trusted_records
    WHERE endpoint = 'matches'
)
