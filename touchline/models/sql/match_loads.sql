-- The greatest row of each match, season and load. DuckDB sorts nulls last.
SELECT * FROM raw_matches
QUALIFY row_number() OVER (
    PARTITION BY match_id, season_id, loaded_at
    ORDER BY matchweek DESC, kickoff DESC, status DESC, result_type DESC, ground DESC,
        home_team DESC, home_team_id DESC, home_abbr DESC, home_score_ht DESC, home_score DESC, home_redcard DESC,
        away_team DESC, away_team_id DESC, away_abbr DESC, away_score_ht DESC, away_score DESC, away_redcard DESC,
        attendance DESC, competition_id DESC
) = 1
