-- The current matches of the history and the stored pages together.
-- uses: extract_matches
-- with raw_matches as: SELECT * FROM main.raw_matches UNION ALL SELECT * FROM extract_matches
-- uses: current_matches
SELECT * FROM current_matches
