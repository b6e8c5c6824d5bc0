-- Each distinct response, with the reason why it failed and, if it did not, its page.
SELECT *, CASE WHEN reason IS NULL THEN body END AS page
FROM (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) OR NOT regexp_matches(body, '^\s*\{') THEN 'bad_json'
        END AS reason
    FROM (
        SELECT DISTINCT 'teams' AS endpoint, * FROM team_responses
        UNION ALL BY NAME SELECT DISTINCT 'squads' AS endpoint, * FROM squad_responses
        UNION ALL BY NAME SELECT DISTINCT 'matches' AS endpoint, * FROM match_responses
    )
)
