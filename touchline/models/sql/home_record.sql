-- Each team's record at home.
-- uses: venue_records
SELECT * EXCLUDE (venue) FROM venue_records WHERE venue = 'home'
