-- Each squad's make-up.
-- uses: dated_squads
SELECT team_id, season_id, count(*) AS players,
    count(*) FILTER ("position" = 'Goalkeeper') AS goalkeepers, count(*) FILTER ("position" = 'Defender') AS defenders,
    count(*) FILTER ("position" = 'Midfielder') AS midfielders, count(*) FILTER ("position" = 'Forward') AS forwards,
    players - goalkeepers - defenders - midfielders - forwards AS other_positions,
    count(DISTINCT nationality) AS nationalities, CAST(sum(season_id - year(born)) AS DOUBLE) / count(born) AS mean_age,
    median(height_cm) FILTER (height_cm BETWEEN 100 AND 250) AS median_height_cm
FROM (
    SELECT * FROM dated_squads
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY team_id, season_id, player_id
        ORDER BY team_name DESC, display_name DESC, first_name DESC, last_name DESC, "position" DESC, shirt_num DESC,
            birth_date DESC, joined_club DESC, nationality DESC, height_cm DESC
    ) = 1
)
GROUP BY team_id, season_id
