-- The mart's rows, numbered in published order.
-- uses: fact_standings
SELECT rank() OVER (
        ORDER BY season_id NULLS LAST, total_points DESC NULLS FIRST,
            goal_difference DESC NULLS FIRST, goal_scored DESC NULLS FIRST
    ) AS place,
    season_id, team_id, team_name, total_points, goal_difference, goal_scored
FROM fact_standings
