-- Different memberships under one hashed key.
-- uses: memberships
SELECT *, md5(player_id || season_id || team_id) AS player_season_team_id,
    count(*) OVER (PARTITION BY player_id || season_id || team_id) AS sharers
FROM memberships
QUALIFY sharers > 1
