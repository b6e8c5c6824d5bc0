-- Results by the balance of red cards.
-- uses: result_sides
SELECT season_id, venue, ['fewer', 'equal', 'more'][sign(extra_cards) + 2] AS cards, count(*) AS games,
    count(*) FILTER (outcome = 'W') AS wins, CAST(sum(earned) AS DOUBLE) / count(*) AS points_per_game,
    CAST(sum(scored - conceded) AS DOUBLE) / count(*) AS goal_margin
FROM result_sides
WHERE extra_cards IS NOT NULL
GROUP BY ALL
