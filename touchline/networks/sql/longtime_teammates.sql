-- All pairs of teammates, kept if they were together in three seasons.
-- uses: memberships
SELECT a.player_id AS player_a, b.player_id AS player_b, count(DISTINCT season_id) AS seasons,
    count(DISTINCT team_id) AS teams, min(season_id) AS first_season, max(season_id) AS last_season
FROM memberships AS a JOIN memberships AS b USING (season_id, team_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING count(DISTINCT season_id) >= 3
