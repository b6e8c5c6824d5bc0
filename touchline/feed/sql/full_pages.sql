-- Team and match pages with at least twenty records.
-- uses: page_records
SELECT run_id, endpoint, competition_id, season_id, matchweek, count(*) AS records
FROM page_records
WHERE endpoint <> 'squads'
GROUP BY ALL
HAVING count(*) >= 20
