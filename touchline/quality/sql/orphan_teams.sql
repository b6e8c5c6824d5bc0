-- References to teams that no team load has.
-- uses: current_matches, current_squads
SELECT *, count(*) AS row_count
FROM (
    SELECT 'home' AS source, season_id, home_team_id AS team_id FROM current_matches
    UNION ALL SELECT 'away', season_id, away_team_id FROM current_matches
    UNION ALL SELECT 'squad', season_id, team_id FROM current_squads
)
ANTI JOIN raw_teams USING (team_id, season_id)
WHERE team_id IS NOT NULL
GROUP BY ALL
