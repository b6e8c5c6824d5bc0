-- Current teams, numbered by name and season.
-- uses: current_teams
SELECT rank() OVER (ORDER BY team_name, season_id) AS place, team_id, season_id, team_name, stadium_name
FROM current_teams
