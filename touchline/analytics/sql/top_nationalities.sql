-- The three most common nationalities of each league season.
-- uses: current_squads
WITH known AS (SELECT * FROM current_squads WHERE player_id IS NOT NULL AND nationality IS NOT NULL)
SELECT competition_id, season_id, nationality, players, players / everyone AS share,
    CAST(rank() OVER (PARTITION BY competition_id, season_id ORDER BY players DESC) AS INT) AS place
FROM (SELECT competition_id, season_id, nationality, count(DISTINCT player_id) AS players FROM known GROUP BY ALL)
JOIN (SELECT competition_id, season_id, count(DISTINCT player_id) AS everyone FROM known GROUP BY ALL)
    USING (competition_id, season_id)
QUALIFY place <= 3
