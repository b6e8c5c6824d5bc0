-- The staged teams, without the time of reading.
-- uses: current_teams
SELECT md5(team_id || season_id) AS team_season_id,
    * EXCLUDE (competition_id) REPLACE (CAST(season_id AS TEXT) AS season_id, try_cast(capacity AS INT) AS capacity)
FROM current_teams
