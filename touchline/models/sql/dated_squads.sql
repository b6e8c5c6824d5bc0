-- Current squad rows with their two dates, null if unreadable.
-- uses: current_squads
SELECT *,
    CASE WHEN regexp_matches(birth_date, '^\d{4}-\d\d-\d\d([T ]|$)') AND birth_date NOT LIKE '0000%'
        THEN try_cast(birth_date[:10] AS DATE) END AS born,
    CASE WHEN regexp_matches(joined_club, '^\d{4}-\d\d-\d\d([T ]|$)') AND joined_club NOT LIKE '0000%'
        THEN try_cast(joined_club[:10] AS DATE) END AS joined
FROM current_squads
