-- The mart over the match history and the stored pages together.
-- uses: extract_matches
-- with raw_matches as: SELECT * FROM main.raw_matches UNION ALL SELECT * FROM extract_matches
-- uses: fact_standings
SELECT * FROM fact_standings
