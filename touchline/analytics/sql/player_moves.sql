-- Each pair of a team that a player left and one that the player joined.
-- uses: memberships
WITH last_season AS (SELECT player_id, season_id + 1 AS season_id, team_id FROM memberships)
SELECT player_id, season_id, gone.team_id AS from_team_id, come.team_id AS to_team_id,
    EXISTS (
        SELECT 1 FROM current_squads AS entry
        WHERE entry.player_id = come.player_id AND entry.season_id = come.season_id AND entry.team_id = come.team_id
            AND is_loan = 1
    ) AS on_loan
FROM (SELECT * FROM last_season EXCEPT SELECT * FROM memberships) AS gone
JOIN (SELECT * FROM memberships EXCEPT SELECT * FROM last_season) AS come USING (player_id, season_id)
