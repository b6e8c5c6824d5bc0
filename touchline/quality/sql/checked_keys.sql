-- The checked key of every staged row, with the columns that trace it.
-- uses: stg_teams, stg_team_squad, stg_matches
SELECT 'stg_matches' AS model, match_id AS key_value, season_id, home_team_id AS team_id, home_team AS label, loaded_at
FROM stg_matches
UNION ALL SELECT 'stg_teams', team_season_id, season_id, team_id, team_name, loaded_at FROM stg_teams
UNION ALL SELECT 'stg_team_squad', player_season_team_id, season_id, team_id, display_name, loaded_at
FROM stg_team_squad
