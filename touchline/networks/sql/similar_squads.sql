-- All pairs of squads with a common player, kept if half their players are common.
-- uses: memberships
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY season_id, team_id) AS size FROM memberships)
SELECT a.season_id AS season_a, a.team_id AS team_a, b.season_id AS season_b, b.team_id AS team_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b USING (player_id)
WHERE (a.season_id, a.team_id) < (b.season_id, b.team_id)
GROUP BY a.season_id, a.team_id, b.season_id, b.team_id, a.size, b.size
HAVING similarity >= 0.5
