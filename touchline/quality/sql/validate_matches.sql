-- Each rule that a current match breaks.
-- uses: current_matches
SELECT match_id, season_id, rule, loaded_at
FROM (
    SELECT match_id, season_id, loaded_at,
        match_id IS NULL OR home_team_id IS NULL OR away_team_id IS NULL AS missing_id,
        home_team_id = away_team_id AS same_team,
        status = 'FullTime' AND (home_score IS NULL OR away_score IS NULL) AS missing_score,
        home_score < 0 OR away_score < 0 OR attendance < 0 AS negative_value,
        home_score_ht > home_score OR away_score_ht > away_score AS halftime_above_final,
        status <> 'FullTime' AND translate(trim(status, ' '), 'FULTIME', 'fultime') = 'fulltime' AS status_spelling
    FROM current_matches
)
UNPIVOT (broken FOR rule IN (missing_id, same_team, missing_score, negative_value, halftime_above_final,
    status_spelling))
WHERE broken
