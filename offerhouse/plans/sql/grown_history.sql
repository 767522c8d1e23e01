-- The history after the next incremental load.
FROM offer_history
UNION ALL BY NAME
SELECT * EXCLUDE (created_at, window_start) FROM {{next_batch}}
