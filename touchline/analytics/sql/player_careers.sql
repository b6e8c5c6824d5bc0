-- Each player's seasons and teams.
-- uses: memberships
WITH stays AS (
    SELECT player_id, team_id, min(season_id) AS since, count(*) AS length
    FROM (SELECT *, season_id - rank() OVER (PARTITION BY player_id, team_id ORDER BY season_id) AS spell
        FROM memberships)
    GROUP BY player_id, team_id, spell
)
SELECT * FROM (
    SELECT player_id, min(season_id) AS first_season, max(season_id) AS last_season,
        count(DISTINCT season_id) AS seasons, count(DISTINCT team_id) AS teams
    FROM memberships GROUP BY player_id
) JOIN (
    SELECT player_id, max(length) AS longest_stay, string_agg(team_id, '>' ORDER BY since, team_id) AS team_path
    FROM (SELECT player_id, team_id, min(since) AS since, max(length) AS length FROM stays GROUP BY ALL)
    GROUP BY player_id
) USING (player_id)
