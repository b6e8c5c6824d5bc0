-- Runs, read off each team's outcomes written as one text.
-- uses: result_sides
SELECT team_id, length(story) AS games,
    list_max([length(run) FOR run IN regexp_split_to_array(story, '[DL]')]) AS longest_winning,
    list_max([length(run) FOR run IN regexp_split_to_array(story, 'L')]) AS longest_unbeaten,
    list_max([length(run) FOR run IN regexp_split_to_array(story, '[WD]')]) AS longest_losing,
    story[-1] AS last_outcome, length(story) - length(rtrim(story, story[-1])) AS last_run
FROM (
    SELECT team_id, string_agg(outcome, '' ORDER BY kickoff_at, season_id, match_id NULLS FIRST) AS story
    FROM result_sides WHERE kickoff_at IS NOT NULL GROUP BY team_id
)
