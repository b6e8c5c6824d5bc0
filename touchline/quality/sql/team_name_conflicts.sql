-- Teams with several spellings in a season.
-- uses: current_matches
SELECT season_id, team_id, count(DISTINCT [name]) AS spellings,
    count(DISTINCT [name]) FILTER (at_home) AS home_spellings,
    count(DISTINCT [name]) FILTER (NOT at_home) AS away_spellings,
    first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS usual_name
FROM (
    SELECT *, count(*) OVER (PARTITION BY season_id, team_id, name) AS uses
    FROM (
        SELECT season_id, unnest([home_team_id, away_team_id]) AS team_id, unnest([home_team, away_team]) AS name,
            unnest([true, false]) AS at_home
        FROM current_matches
        WHERE status = 'FullTime'
    )
)
WHERE team_id IS NOT NULL
GROUP BY season_id, team_id
HAVING spellings > 1
