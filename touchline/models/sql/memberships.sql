-- Who is in which current squad.
-- uses: current_squads
SELECT DISTINCT player_id, season_id, team_id FROM current_squads WHERE player_id IS NOT NULL AND team_id IS NOT NULL
