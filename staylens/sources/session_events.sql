-- The events that can be placed in a session, numbered in their order.
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY "timestamp", record_id) AS step
FROM ${stored_events}
WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL
