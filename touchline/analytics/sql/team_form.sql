-- The last five outcomes before each result.
-- uses: result_sides
SELECT season_id, match_id, team_id, kickoff_at, venue, outcome,
    coalesce(string_agg(outcome, '') OVER recent, '') AS form,
    CAST(coalesce(sum(earned) OVER recent, 0) AS BIGINT) AS form_points
FROM result_sides
WHERE kickoff_at IS NOT NULL
WINDOW recent AS (
    PARTITION BY team_id, season_id ORDER BY kickoff_at, match_id NULLS FIRST ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
