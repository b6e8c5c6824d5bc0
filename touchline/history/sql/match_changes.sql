-- What each reload changed about a match.
-- uses: match_loads
SELECT match_id, season_id, loaded_at, change, previous_loaded_at, old_home_score, old_away_score,
    home_score AS new_home_score, away_score AS new_away_score, old_kickoff, kickoff AS new_kickoff
FROM (
    SELECT *, over_now AND NOT over_before AS finished, over_before AND NOT over_now AS withdrawn,
        over_now AND over_before AND [home_score, away_score]
            IS DISTINCT FROM [old_home_score, old_away_score] AS corrected,
        kickoff IS DISTINCT FROM old_kickoff AS rescheduled
    FROM (
        SELECT *, coalesce(status = 'FullTime', false) AS over_now, lag(over_now) OVER loads AS over_before,
            lag(loaded_at) OVER loads AS previous_loaded_at, lag(kickoff) OVER loads AS old_kickoff,
            lag(home_score) OVER loads AS old_home_score, lag(away_score) OVER loads AS old_away_score
        FROM match_loads
        WINDOW loads AS (PARTITION BY match_id, season_id ORDER BY loaded_at)
    )
)
UNPIVOT (applies FOR change IN (finished, withdrawn, corrected, rescheduled))
WHERE applies AND match_id IS NOT NULL AND previous_loaded_at IS NOT NULL
