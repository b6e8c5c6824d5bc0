-- Teams with their squad sizes and points.
-- uses: current_teams, current_squads, result_sides
WITH wide AS (
    SELECT team_id, season_id, competition_id, team_name, capacity, coalesce(players, 0) AS players,
        coalesce(loan_players, 0) AS loan_players, coalesce(played, 0) AS played, coalesce(points, 0) AS points
    FROM current_teams
    LEFT JOIN (
        SELECT team_id, season_id, count(DISTINCT player_id) AS players,
            count(DISTINCT player_id) FILTER (is_loan = 1) AS loan_players
        FROM current_squads GROUP BY ALL
    ) USING (team_id, season_id)
    LEFT JOIN (
        SELECT team_id, season_id, count(*) AS played, CAST(sum(earned) AS BIGINT) AS points
        FROM result_sides GROUP BY ALL
    ) USING (team_id, season_id)
    WHERE team_id IS NOT NULL
)
SELECT wide.*, wide.points - earlier.points AS points_change
FROM wide LEFT JOIN wide AS earlier ON earlier.team_id = wide.team_id AND earlier.season_id = wide.season_id - 1
