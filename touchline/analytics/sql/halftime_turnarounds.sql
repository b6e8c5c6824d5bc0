-- Results by the state at half time.
-- uses: result_sides
SELECT season_id, team_id, count(*) FILTER (halftime_lead > 0) AS led, count(*) FILTER (halftime_lead = 0) AS level,
    count(*) FILTER (halftime_lead < 0) AS trailed, count(*) FILTER (halftime_lead < 0 AND earned = 3) AS comeback_wins,
    CAST(coalesce(sum(earned) FILTER (halftime_lead < 0), 0) AS BIGINT) AS points_rescued,
    CAST(coalesce(sum(3 - earned) FILTER (halftime_lead > 0), 0) AS BIGINT) AS points_dropped
FROM result_sides
WHERE home_score_ht BETWEEN 0 AND home_score AND away_score_ht BETWEEN 0 AND away_score
GROUP BY ALL
