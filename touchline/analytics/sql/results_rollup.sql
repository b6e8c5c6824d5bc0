-- Outcomes, goals and crowds at four levels.
-- uses: result_sides
SELECT ['competition_season', 'competition', 'season', 'all'][grouping(competition_id, season_id) + 1] AS level,
    competition_id, season_id, count(*) // 2 AS matches, count(*) FILTER (home_score > away_score) // 2 AS home_wins,
    count(*) FILTER (home_score = away_score) // 2 AS draws,
        count(*) FILTER (home_score < away_score) // 2 AS away_wins,
    count(DISTINCT team_id) AS teams, CAST(sum(scored + conceded) AS DOUBLE) / count(*) AS goals_per_match,
    CAST(sum(attendance) FILTER (attendance > 0) AS DOUBLE) / count(*) FILTER (attendance > 0) AS mean_attendance
FROM result_sides
GROUP BY CUBE (competition_id, season_id)
HAVING count(*) > 0
