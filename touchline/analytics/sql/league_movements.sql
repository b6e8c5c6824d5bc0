-- Teams that entered, left or moved between consecutive seasons.
-- uses: current_teams
WITH later AS (SELECT season_id, team_id, competition_id AS to_competition
    FROM current_teams WHERE team_id IS NOT NULL),
earlier AS (SELECT season_id + 1 AS season_id, team_id, to_competition AS from_competition FROM later)
SELECT season_id, team_id,
    CASE WHEN from_competition IS NULL THEN 'entered' WHEN to_competition IS NULL THEN 'left'
        ELSE 'moved' END AS movement,
    from_competition, to_competition
FROM earlier FULL JOIN later USING (season_id, team_id)
WHERE from_competition IS DISTINCT FROM to_competition
    AND season_id IN (SELECT season_id FROM earlier INTERSECT SELECT season_id FROM later)
