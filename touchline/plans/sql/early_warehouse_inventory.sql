-- The inventory of a warehouse built from the loads before 2026.
-- with raw_teams as: SELECT * FROM main.raw_teams WHERE loaded_at < '2026-01-01'
-- with raw_players as: SELECT * FROM main.raw_players WHERE loaded_at < '2026-01-01'
-- with raw_matches as: SELECT * FROM main.raw_matches WHERE loaded_at < '2026-01-01'
-- uses: warehouse_inventory
SELECT * FROM warehouse_inventory
