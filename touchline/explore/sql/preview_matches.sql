-- The first twenty current matches.
-- uses: current_matches
SELECT CAST(row_number() OVER (ORDER BY season_id, matchweek, match_id) AS INT) AS place,
    season_id, matchweek, match_id, kickoff, status, home_team, away_team, home_score, away_score
FROM current_matches
QUALIFY place <= 20
