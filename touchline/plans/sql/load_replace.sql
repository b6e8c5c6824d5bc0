-- What remains after the replacement.
-- uses: current_squads
SELECT team_id, season_id, player_id, display_name, loaded_at FROM current_squads
