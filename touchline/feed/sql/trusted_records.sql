-- The records that get loaded: teams of runs without a failed team page, their squads, and all matches.
-- uses: page_records
WITH teams AS (
    SELECT * FROM page_records
    WHERE endpoint = 'teams'
        AND run_id NOT IN (SELECT run_id FROM judged_responses WHERE endpoint = 'teams' AND reason IS NOT NULL)
)
SELECT * FROM teams
UNION ALL
SELECT * FROM page_records WHERE endpoint = 'matches'
UNION ALL
SELECT * FROM page_records AS squad
SEMI JOIN teams ON squad.run_id = teams.run_id AND squad.season_id = teams.season_id
    AND squad.team_id = (teams.r ->> 'id')
