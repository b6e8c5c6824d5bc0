-- The current matches, with empty text as null.
-- uses: current_matches
SELECT * REPLACE (
    nullif(match_id, '') AS match_id, nullif(kickoff, '') AS kickoff, nullif(status, '') AS status,
    nullif(result_type, '') AS result_type, nullif(ground, '') AS ground,
    nullif(home_team, '') AS home_team, nullif(home_team_id, '') AS home_team_id, nullif(home_abbr, '') AS home_abbr,
    nullif(away_team, '') AS away_team, nullif(away_team_id, '') AS away_team_id, nullif(away_abbr, '') AS away_abbr
)
FROM current_matches
