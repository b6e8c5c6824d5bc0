-- The newest row of each team and season.
SELECT * FROM raw_teams
QUALIFY row_number() OVER (
    PARTITION BY team_id, season_id
    ORDER BY loaded_at DESC, team_name DESC, short_name DESC, abbreviation DESC, stadium_name DESC,
        city DESC, capacity DESC, country DESC, competition_id DESC
) = 1
