-- Each current squad in one row.
-- uses: current_squads
SELECT team_id, season_id, loaded_at, count(*) AS row_count, count(DISTINCT player_id) AS players,
    coalesce(string_agg(DISTINCT player_id, ',' ORDER BY player_id), '') AS player_ids
FROM current_squads
GROUP BY ALL
