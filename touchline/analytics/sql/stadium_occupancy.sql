-- Home crowds against capacity.
-- uses: current_matches, current_teams
SELECT game.season_id, home_team_id AS team_id, count(*) AS games, CAST(sum(attendance) AS BIGINT) AS total_attendance,
    max(attendance) AS peak_attendance, capacity, total_attendance / (games * CAST(capacity AS DOUBLE)) AS occupancy,
    CASE WHEN capacity IS NOT NULL THEN count(*) FILTER (attendance > capacity) END AS games_over_capacity
FROM current_matches AS game
LEFT JOIN current_teams AS host ON host.team_id = home_team_id AND host.season_id = game.season_id AND capacity > 0
WHERE status = 'FullTime' AND home_team_id IS NOT NULL AND attendance > 0
GROUP BY game.season_id, home_team_id, capacity
