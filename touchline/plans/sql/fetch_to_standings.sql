-- The mart over the match pages that the runs ask for.
-- uses: request_grid
-- with match_responses as: FROM main.match_responses SEMI JOIN request_grid USING (run_id, season_id, matchweek)
-- uses: extract_matches
-- with raw_matches as: SELECT * FROM extract_matches
-- uses: fact_standings
SELECT * FROM fact_standings
