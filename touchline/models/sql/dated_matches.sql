-- Current matches with their kickoff as a time, null if unreadable.
-- uses: current_matches
SELECT *,
    CASE WHEN regexp_full_match(kickoff, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d)?(Z|[+-]\d\d(:?\d\d)?)?')
        AND kickoff NOT LIKE '0000%'
        THEN try_cast(regexp_extract(kickoff, '^.{10}([T ].{8})?') AS TIMESTAMP) END AS kickoff_at
FROM current_matches
