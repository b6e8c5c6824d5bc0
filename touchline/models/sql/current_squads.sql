-- All rows of each squad's newest load.
SELECT * FROM raw_players QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY team_id, season_id)
