-- The standings mart, without the time of building.
-- uses: home_record, away_record
SELECT home.season_id, home.team_id, home.team_name, home.games + away.games AS total_games,
    home.games AS total_home_games, home.points AS total_home_points, home.goals_for AS total_home_scores,
    home.goals_against AS total_home_against, home.goal_difference AS home_goal_difference,
    home.won AS home_win, home.drawn AS home_draw, home.lost AS home_lose,
    away.games AS total_away_games, away.points AS total_away_points, away.goals_for AS total_away_scores,
    away.goals_against AS total_away_against, away.goal_difference AS away_goal_difference,
    away.won AS away_win, away.drawn AS away_draw, away.lost AS away_lose,
    home.won + away.won AS total_win, home.drawn + away.drawn AS total_draw, home.lost + away.lost AS total_lose,
    home.goals_for + away.goals_for AS goal_scored, home.goals_against + away.goals_against AS goal_against,
    goal_scored - goal_against AS goal_difference, 3 * total_win + total_draw AS total_points, home.loaded_at
FROM home_record AS home FULL JOIN away_record AS away USING (season_id, team_id)
