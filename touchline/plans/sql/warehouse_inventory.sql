-- The size and newest load of every relation in a freshly built warehouse.
-- uses: stg_teams, stg_team_squad, fact_standings
SELECT 'raw_teams' AS relation, 'raw' AS layer, 'table' AS kind, count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM raw_teams
UNION ALL SELECT 'raw_players', 'raw', 'table', count(*), max(loaded_at) FROM raw_players
UNION ALL SELECT 'raw_matches', 'raw', 'table', count(*), max(loaded_at) FROM raw_matches
UNION ALL SELECT 'stg_teams', 'staging', 'view', count(*), max(loaded_at) FROM stg_teams
UNION ALL SELECT 'stg_team_squad', 'staging', 'view', count(*), max(loaded_at) FROM stg_team_squad
UNION ALL SELECT 'stg_matches', 'staging', 'view', count(*), max(loaded_at) FROM stg_matches
UNION ALL SELECT 'fact_standings', 'marts', 'table', count(*), max(loaded_at) FROM fact_standings
