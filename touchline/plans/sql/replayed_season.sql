-- A new load of 2025 from the latest answer that any run got for each page, without its stamp.
-- uses: listed_pages
WITH competitions AS (
    SELECT DISTINCT competition_id FROM team_responses
), latest AS (
    FROM listed_pages WHERE season_id = 2025
    QUALIFY row_number() OVER (PARTITION BY competition_id, endpoint, slot ORDER BY fetched_at DESC, run_id DESC) = 1
), answers AS (
    FROM (
        SELECT competition_id, 'teams' AS endpoint, '' AS slot FROM competitions
        UNION SELECT competition_id, 'matches', unnest(range(1, 39))::VARCHAR FROM competitions
        UNION SELECT competition_id, 'squads', unnest(records) ->> 'id' FROM latest WHERE endpoint = 'teams'
    )
    LEFT JOIN latest USING (competition_id, endpoint, slot)
    WHERE slot IS NOT NULL
), targets (endpoint, table_name, id_field) AS (
    VALUES ('teams', 'raw_teams', 'id'), ('squads', 'raw_players', 'id'), ('matches', 'raw_matches', 'matchId')
)
SELECT competition_id, table_name, count(slot) AS requests, count(slot) - count(slot) FILTER (good) AS failed,
    coalesce(sum(len(records)), 0)::BIGINT AS row_count,
    len(list_distinct(flatten(list([record ->> id_field FOR record IN records])))) AS entities
FROM competitions CROSS JOIN targets LEFT JOIN answers USING (competition_id, endpoint)
GROUP BY competition_id, table_name
