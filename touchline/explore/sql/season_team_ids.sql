-- The team ids of each competition and season.
SELECT DISTINCT competition_id, season_id, team_id FROM raw_teams WHERE team_id IS NOT NULL
