-- The load that each row of the three raw tables belongs to.
SELECT 'raw_teams' AS table_name, competition_id, season_id, loaded_at FROM raw_teams
UNION ALL SELECT 'raw_players', competition_id, season_id, loaded_at FROM raw_players
UNION ALL SELECT 'raw_matches', competition_id, season_id, loaded_at FROM raw_matches
