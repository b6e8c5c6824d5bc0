-- Rows without a key.
-- uses: checked_keys
SELECT * EXCLUDE (key_value) FROM checked_keys WHERE key_value IS NULL
