-- Team 3's players on loan.
-- uses: current_squads
SELECT team_id, season_id, player_id, display_name, "position", shirt_num, joined_club, nationality, loaded_at
FROM current_squads
WHERE team_id = '3' AND is_loan = 1
