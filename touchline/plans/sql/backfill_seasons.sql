-- What seasons 2021 to 2025 hold once their own responses are loaded.
-- with team_responses as: SELECT * FROM main.team_responses WHERE season_id BETWEEN 2021 AND 2025
-- uses: extracted_loads
SELECT table_name, season_id, count(loaded_at) AS row_count, count(DISTINCT entity) AS entities,
    count(DISTINCT loaded_at) AS loads
FROM (SELECT unnest(['raw_teams', 'raw_players', 'raw_matches']) AS table_name, range AS season_id
    FROM range(2021, 2026))
LEFT JOIN extracted_loads USING (table_name, season_id)
GROUP BY ALL
