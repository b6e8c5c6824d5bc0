-- The periods in which a team kept its name, stadium and capacity.
WITH kept AS (
    SELECT * FROM raw_teams
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY team_id, season_id, loaded_at
        ORDER BY team_name DESC, short_name DESC, abbreviation DESC, stadium_name DESC, city DESC, capacity DESC
    ) = 1
),
marked AS (
    SELECT *, [team_name, stadium_name, CAST(capacity AS TEXT)] AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY team_id, season_id ORDER BY loaded_at) AS changed
    FROM kept
),
numbered AS (
    SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY team_id, season_id ORDER BY loaded_at) AS number FROM marked
)
SELECT team_id, season_id, CAST(number AS INT) AS version, team_name, stadium_name, capacity,
    min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER (PARTITION BY team_id, season_id ORDER BY number) AS valid_to, count(*) AS loads
FROM numbered
GROUP BY team_id, season_id, number, team_name, stadium_name, capacity
