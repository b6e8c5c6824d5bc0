-- The last row of each stretch of unchanged loads.
-- uses: match_loads
WITH marked AS (
    SELECT *,
        list_value(*COLUMNS('^(kickoff|status|result_type|ground|(home|away)_(team|team_id|abbr))$')) AS texts,
        list_value(*COLUMNS('^(matchweek|attendance|competition_id|(home|away)_(score_ht|score|redcard))$')) AS numbers
    FROM match_loads
),
stretches AS (
    SELECT * EXCLUDE (texts, numbers, changed),
        sum(CAST(changed AS INT)) OVER (PARTITION BY match_id, season_id ORDER BY loaded_at) AS stretch
    FROM (
        SELECT *, texts IS DISTINCT FROM lag(texts) OVER loads OR numbers
            IS DISTINCT FROM lag(numbers) OVER loads AS changed
        FROM marked
        WINDOW loads AS (PARTITION BY match_id, season_id ORDER BY loaded_at)
    )
)
SELECT * EXCLUDE (stretch), min(loaded_at) OVER same AS first_loaded_at, count(*) OVER same AS loads
FROM stretches
WINDOW same AS (PARTITION BY match_id, season_id, stretch)
QUALIFY loaded_at = max(loaded_at) OVER same
