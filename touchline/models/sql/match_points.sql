-- Both sides' points and labels, looked up by the sign of the home side's lead. No score is an away win.
-- uses: completed_matches
SELECT season_id, match_id, home_team_id, home_team, home_score_final, away_score_final, away_team_id, away_team,
    home_team_points, home_team_status, away_team_points, away_team_status, loaded_at
FROM completed_matches
JOIN (VALUES (1, 3, 'W', 0, 'L'), (0, 1, 'D', 1, 'D'), (-1, 0, 'L', 3, 'W'))
    AS award(home_lead, home_team_points, home_team_status, away_team_points, away_team_status)
    ON home_lead = coalesce(sign(CAST(home_score_final AS BIGINT) - away_score_final), -1)
