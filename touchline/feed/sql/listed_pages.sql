-- Each distinct response, with its team or matchweek as one non-null slot, and the records of its page.
-- uses: judged_responses
SELECT run_id, competition_id, endpoint, season_id, coalesce(team_id, matchweek::VARCHAR, '') AS slot, fetched_at,
    reason IS NULL AS good,
    CASE WHEN endpoint = 'squads' THEN json_extract(page, '$.players[*]') ELSE json_extract(page, '$.data[*]') END AS records
FROM judged_responses
