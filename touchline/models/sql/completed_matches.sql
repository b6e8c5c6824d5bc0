-- The staged matches that are finished.
-- uses: stg_matches
SELECT * FROM stg_matches WHERE status = 'FullTime'
