-- Teams whose squad lags behind their team loads.
SELECT team_id, season_id, CASE WHEN squad_loaded_at IS NULL THEN 'missing' ELSE 'stale' END AS state,
    max(loaded_at) AS team_loaded_at, squad_loaded_at,
    count(DISTINCT loaded_at) FILTER (loaded_at > coalesce(squad_loaded_at, '-infinity')) AS loads_behind
FROM raw_teams
LEFT JOIN (SELECT team_id, season_id, max(loaded_at) AS squad_loaded_at FROM raw_players GROUP BY ALL)
    USING (team_id, season_id)
WHERE team_id IS NOT NULL
GROUP BY team_id, season_id, squad_loaded_at
HAVING loads_behind > 0
