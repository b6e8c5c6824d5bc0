-- Values in kept rows that staging cannot read.
-- uses: current_teams, dated_squads, dated_matches
WITH numbers AS (
    SELECT 'raw_teams' AS table_name, 'capacity' AS column_name, capacity AS number FROM current_teams
    UNION ALL
    SELECT 'raw_players', column_name, number FROM dated_squads UNPIVOT (number FOR column_name IN (shirt_num, is_loan))
    UNION ALL
    SELECT 'raw_matches', column_name, number FROM dated_matches UNPIVOT (number FOR column_name IN (
        matchweek, home_score_ht, home_score, home_redcard, away_score_ht, away_score, away_redcard, attendance
    ))
)
SELECT *, count(*) AS row_count
FROM (
    SELECT table_name, column_name, CAST(number AS TEXT) AS bad_value FROM numbers WHERE try_cast(number AS INT) IS NULL
    UNION ALL SELECT 'raw_players', 'birth_date', birth_date FROM dated_squads WHERE born IS NULL
    UNION ALL SELECT 'raw_players', 'joined_club', joined_club FROM dated_squads WHERE joined IS NULL
    UNION ALL SELECT 'raw_matches', 'kickoff', kickoff FROM dated_matches WHERE kickoff_at IS NULL
)
WHERE bad_value IS NOT NULL
GROUP BY ALL
