-- Each team's record.
-- uses: league_table
SELECT * EXCLUDE (team_name, goal_difference, place) FROM league_table
