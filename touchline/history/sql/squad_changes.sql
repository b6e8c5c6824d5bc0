-- The difference between each squad snapshot and the one before.
WITH steps AS (
    SELECT *, lag(players) OVER loads AS earlier, lag(loaded_at) OVER loads AS previous_loaded_at
    FROM (
        SELECT team_id, season_id, loaded_at, list_distinct(list(player_id)) AS players
        FROM raw_players WHERE team_id IS NOT NULL GROUP BY ALL
    )
    WINDOW loads AS (PARTITION BY team_id, season_id ORDER BY loaded_at)
)
SELECT team_id, season_id, loaded_at, player_id,
    CASE WHEN list_contains(players, player_id) THEN 'joined' ELSE 'left' END AS change, previous_loaded_at
FROM (SELECT *, unnest(list_distinct(players || earlier)) AS player_id FROM steps WHERE earlier IS NOT NULL)
WHERE list_contains(players, player_id) <> list_contains(earlier, player_id)
