-- Each squad's newest load, where a fetched squad must be strictly newer than the stored one.
-- uses: current_squads, extract_squads
SELECT * EXCLUDE (stored)
FROM (SELECT *, true AS stored FROM current_squads UNION ALL SELECT *, false FROM extract_squads)
QUALIFY rank() OVER (PARTITION BY team_id, season_id ORDER BY loaded_at DESC, stored DESC) = 1
