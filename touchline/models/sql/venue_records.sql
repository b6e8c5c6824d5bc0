-- The record of each season, team, spelling and venue.
-- uses: match_points
SELECT venue, season_id, team_id, team_name, count(DISTINCT match_id) AS games,
    count(*) FILTER (label = 'W') AS won, count(*) FILTER (label = 'D') AS drawn,
    count(*) FILTER (label = 'L') AS lost, 3 * won + drawn AS points,
    CAST(sum(scored) AS BIGINT) AS goals_for, CAST(sum(conceded) AS BIGINT) AS goals_against,
    goals_for - goals_against AS goal_difference, max(loaded_at) AS loaded_at
FROM (
    SELECT season_id, match_id, loaded_at, unnest(['home', 'away']) AS venue,
        unnest([home_team_id, away_team_id]) AS team_id, unnest([home_team, away_team]) AS team_name,
        unnest([home_team_status, away_team_status]) AS label,
        unnest([home_score_final, away_score_final]) AS scored,
        unnest([away_score_final, home_score_final]) AS conceded
    FROM match_points
)
GROUP BY venue, season_id, team_id, team_name
