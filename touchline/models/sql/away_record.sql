-- Each team's record away.
-- uses: venue_records
SELECT * EXCLUDE (venue) FROM venue_records WHERE venue = 'away'
