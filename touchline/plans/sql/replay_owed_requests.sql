-- What each run asks for again, what other runs' good pages give it, and its rows before and after.
-- uses: request_grid, listed_pages
WITH good_pages AS (
    FROM listed_pages WHERE good
), spare AS (
    SELECT * EXCLUDE (run_id) FROM good_pages
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, endpoint, season_id, slot ORDER BY fetched_at DESC, run_id DESC) = 1
), asked_first AS (
    FROM (SELECT run_id, competition_id, endpoint, season_id, coalesce(matchweek::VARCHAR, '') AS slot FROM request_grid)
    ANTI JOIN good_pages USING (run_id, endpoint, season_id, slot)
    LEFT JOIN spare USING (competition_id, endpoint, season_id, slot)
), answered AS (
    SELECT unnest([false, true]) AS resumed, * FROM listed_pages
    UNION ALL BY NAME SELECT true AS resumed, * FROM asked_first WHERE good
), squads_wanted AS (
    SELECT DISTINCT resumed, run_id, 'squads' AS endpoint, season_id, unnest(records) ->> 'id' AS slot
    FROM answered WHERE endpoint = 'teams'
), discarded AS (
    SELECT resumed, run_id FROM answered WHERE endpoint = 'teams' GROUP BY resumed, run_id, season_id HAVING NOT bool_or(good)
), asked_second AS (
    FROM (FROM squads_wanted ANTI JOIN discarded USING (resumed, run_id) WHERE resumed AND slot IS NOT NULL)
    JOIN fetch_runs USING (run_id)
    ANTI JOIN good_pages USING (run_id, endpoint, season_id, slot)
    LEFT JOIN spare USING (competition_id, endpoint, season_id, slot)
), loaded AS (
    FROM answered WHERE endpoint = 'matches'
    UNION ALL BY NAME FROM answered ANTI JOIN discarded USING (resumed, run_id) WHERE endpoint = 'teams'
    UNION ALL BY NAME FROM (FROM answered UNION ALL BY NAME FROM asked_second)
    SEMI JOIN squads_wanted USING (resumed, run_id, endpoint, season_id, slot) ANTI JOIN discarded USING (resumed, run_id)
)
SELECT run_id, endpoint, count(asked) AS asked, count(asked) FILTER (good) AS recovered,
    coalesce(sum(len(records)) FILTER (NOT resumed), 0)::BIGINT AS rows_before,
    coalesce(sum(len(records)) FILTER (resumed), 0)::BIGINT AS rows_after
FROM (
    SELECT run_id, unnest(['teams', 'squads', 'matches']) AS endpoint FROM fetch_runs
    UNION ALL BY NAME SELECT run_id, endpoint, good, true AS asked FROM (FROM asked_first UNION ALL BY NAME FROM asked_second)
    UNION ALL BY NAME SELECT run_id, endpoint, resumed, records FROM loaded SEMI JOIN fetch_runs USING (run_id)
)
GROUP BY run_id, endpoint
