WITH used AS (SELECT * FROM ${session_events}),
added AS (
    SELECT * FROM used
    WHERE event_type = 'add_to_cart' AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_id ORDER BY step) = 1
),
decided AS (
    SELECT a.record_id, if(d.event_type = 'booking', 'booked', 'removed') AS outcome, d."timestamp" AS decided_at
    FROM added a JOIN used d ON d.session_id = a.session_id AND d.step > a.step
    WHERE d.event_type = 'booking' OR (d.event_type = 'remove_from_cart' AND d.item_id = a.item_id)
    QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY d.step) = 1
)
SELECT session_id, item_id, hotel_id, room_type, ${plain_number(price)} AS price,
    coalesce(outcome, 'abandoned') AS outcome, decided_at
FROM added LEFT JOIN decided USING (record_id)
