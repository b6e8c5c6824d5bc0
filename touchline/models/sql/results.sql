-- Current matches with a usable final score.
-- uses: dated_matches
SELECT * FROM dated_matches
WHERE status = 'FullTime' AND home_score >= 0 AND away_score >= 0 AND home_team_id <> away_team_id
