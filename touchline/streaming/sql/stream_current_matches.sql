-- Each match's latest state, and when it was first seen and first finished.
-- uses: current_matches
SELECT latest.match_id, latest.season_id, status, kickoff, home_team_id, away_team_id, home_score, away_score,
    loaded_at, first_loaded_at, first_finished_at
FROM current_matches AS latest
JOIN (
    SELECT match_id, season_id, min(loaded_at) AS first_loaded_at,
        min(loaded_at) FILTER (status = 'FullTime') AS first_finished_at
    FROM raw_matches GROUP BY ALL
) AS firsts ON latest.match_id IS NOT DISTINCT FROM firsts.match_id AND latest.season_id = firsts.season_id
