-- Each run's team and matchweek requests.
WITH seasons AS (SELECT *, unnest(range(season_start, season_end + 1)) AS season_id FROM fetch_runs)
SELECT run_id, 'teams' AS endpoint, season_id, CAST(NULL AS INT) AS matchweek, competition_id,
    format('/v1/competitions/{}/seasons/{}/teams?_limit=20', competition_id, season_id) AS path
FROM seasons
UNION ALL
SELECT run_id, 'matches', season_id, CAST(week AS INT), competition_id,
    format('/v2/matches?competition={}&season={}&matchweek={}&_limit=20', competition_id, season_id, week)
FROM (SELECT *, unnest(range(1, matchweeks + 1)) AS week FROM seasons)
