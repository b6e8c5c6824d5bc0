-- Both sides of every dated match, with the last squad and team row that had been loaded at its kickoff.
-- uses: dated_matches
WITH both_sides AS (
    SELECT season_id, match_id, 'home' AS venue, home_team_id AS team_id, kickoff_at FROM dated_matches
    UNION ALL SELECT season_id, match_id, 'away', away_team_id, kickoff_at FROM dated_matches
),
known AS (
    SELECT *,
        (SELECT max(loaded_at) FROM raw_players AS p
         WHERE p.team_id = s.team_id AND p.season_id = s.season_id AND p.loaded_at <= s.kickoff_at) AS squad_loaded_at,
        (SELECT max(loaded_at) FROM raw_teams AS t
         WHERE t.team_id = s.team_id AND t.season_id = s.season_id AND t.loaded_at <= s.kickoff_at) AS team_loaded_at
    FROM both_sides AS s
    WHERE kickoff_at IS NOT NULL
),
squad_loads AS (
    SELECT team_id, season_id, loaded_at AS squad_loaded_at, count(DISTINCT player_id) AS players,
        count(DISTINCT player_id) FILTER (is_loan = 1) AS loan_players
    FROM raw_players
    GROUP BY ALL
),
team_loads AS (
    SELECT team_id, season_id, loaded_at AS team_loaded_at, stadium_name, capacity
    FROM raw_teams
    QUALIFY row_number() OVER (
        PARTITION BY team_id, season_id, loaded_at
        ORDER BY team_name DESC, short_name DESC, abbreviation DESC, stadium_name DESC, city DESC, capacity DESC
    ) = 1
)
SELECT season_id, match_id, venue, team_id, kickoff_at, squad_loaded_at, players, loan_players,
    team_loaded_at, stadium_name, capacity
FROM known
LEFT JOIN squad_loads USING (team_id, season_id, squad_loaded_at)
LEFT JOIN team_loads USING (team_id, season_id, team_loaded_at)
