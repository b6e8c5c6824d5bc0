-- Each league season against its full schedule, with every expected pair spelt out.
-- uses: current_matches
WITH listed AS (SELECT DISTINCT competition_id, season_id, team_id FROM raw_teams),
schedule AS (
    SELECT competition_id, season_id, host.team_id AS home_team_id, guest.team_id AS away_team_id, true AS due
    FROM listed AS host JOIN listed AS guest USING (competition_id, season_id)
    WHERE host.team_id <> guest.team_id
),
pairs AS (
    SELECT competition_id, season_id, home_team_id, away_team_id, due, count(loaded_at) AS meetings
    FROM schedule FULL JOIN current_matches USING (competition_id, season_id, home_team_id, away_team_id)
    GROUP BY ALL
)
SELECT competition_id, season_id, teams, count(due) AS expected_pairs,
    count(due) FILTER (meetings = 0) AS missing_pairs, count(due) FILTER (meetings > 1) AS repeated_pairs,
    CAST(coalesce(sum(meetings) FILTER (due IS NULL), 0) AS BIGINT) AS stray_matches
FROM (SELECT competition_id, season_id, count(team_id) AS teams FROM listed GROUP BY ALL)
LEFT JOIN pairs USING (competition_id, season_id)
GROUP BY ALL
