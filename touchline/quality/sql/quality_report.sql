-- The six key checks.
-- uses: duplicate_keys, null_key_rows
SELECT model, column_name, check_name, count(found) AS failures, count(found) = 0 AS passed
FROM (
    SELECT *, unnest(['unique', 'not_null']) AS check_name
    FROM (VALUES ('stg_matches', 'match_id'), ('stg_teams', 'team_season_id'), ('stg_team_squad',
        'player_season_team_id'))
        AS checked(model, column_name)
)
LEFT JOIN (
    SELECT model, 'unique' AS check_name, true AS found FROM duplicate_keys
    UNION ALL SELECT model, 'not_null', true FROM null_key_rows
) USING (model, check_name)
GROUP BY ALL
