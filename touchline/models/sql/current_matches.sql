-- The newest row of each match and season.
-- uses: match_loads
SELECT * FROM match_loads QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY match_id, season_id)
