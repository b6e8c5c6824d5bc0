-- The requests that are still owed.
-- uses: request_states
SELECT * FROM request_states WHERE state <> 'done'
