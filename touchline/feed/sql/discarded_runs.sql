-- The runs with a failed team page.
-- uses: judged_responses
SELECT run_id, min(competition_id) AS competition_id, min(loaded_at) AS loaded_at,
    string_agg(season_id, ',' ORDER BY season_id) AS failed_seasons
FROM judged_responses
WHERE endpoint = 'teams' AND reason IS NOT NULL
GROUP BY run_id
