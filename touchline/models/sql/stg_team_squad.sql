-- The staged squads, without the time of reading.
-- uses: dated_squads
SELECT md5(player_id || season_id || team_id) AS player_season_team_id, CAST(season_id AS TEXT) AS season_id,
    * EXCLUDE (season_id, team_name, competition_id, born, joined) REPLACE (
        try_cast(shirt_num AS INT) AS shirt_num, born AS birth_date, joined AS joined_club,
        try_cast(is_loan AS INT) AS is_loan
    )
FROM dated_squads
