-- The load and the id of each row in the stored pages.
-- uses: extract_teams, extract_squads, extract_matches
SELECT 'raw_teams' AS table_name, competition_id, season_id, loaded_at, team_id AS entity FROM extract_teams
UNION ALL SELECT 'raw_players', competition_id, season_id, loaded_at, player_id FROM extract_squads
UNION ALL SELECT 'raw_matches', competition_id, season_id, loaded_at, match_id FROM extract_matches
