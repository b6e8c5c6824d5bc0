-- Everything that each team reaches through results.
-- uses: result_sides
WITH RECURSIVE links AS (SELECT DISTINCT team_id, opponent_id FROM result_sides),
reach(team_id, other) AS (
    SELECT team_id, team_id FROM links
    UNION
    SELECT reach.team_id, opponent_id FROM reach JOIN links ON links.team_id = reach.other
)
SELECT team_id, min(other) AS system_id, count(*) AS system_teams FROM reach GROUP BY team_id
