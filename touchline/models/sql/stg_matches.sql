-- The staged matches, without the time of reading.
-- uses: dated_matches
SELECT md5(match_id || season_id) AS match_season_id, match_id, CAST(season_id AS TEXT) AS season_id,
    try_cast(matchweek AS INT) AS matchweek, kickoff_at, status, result_type, ground,
    home_team, home_team_id, try_cast(home_score_ht AS INT) AS home_score_halftime,
    try_cast(home_score AS INT) AS home_score_final, try_cast(home_redcard AS INT) AS home_redcards,
    away_team, away_team_id, try_cast(away_score_ht AS INT) AS away_score_halftime,
    try_cast(away_score AS INT) AS away_score_final, try_cast(away_redcard AS INT) AS away_redcards,
    try_cast(attendance AS INT) AS attendance, loaded_at
FROM dated_matches
