WITH used AS (SELECT * FROM ${stored_events} WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT record_id, session_id, user_id, "timestamp" AS checkout_at
FROM used c
WHERE event_type = 'start_checkout' AND NOT EXISTS (
    SELECT 1 FROM used b
    WHERE b.event_type = 'booking' AND b.session_id = c.session_id
        AND b."timestamp" BETWEEN c."timestamp" AND c."timestamp" + INTERVAL 30 MINUTE
)
