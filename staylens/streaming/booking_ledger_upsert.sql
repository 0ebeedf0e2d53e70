WITH used AS (SELECT * FROM ${stored_events} WHERE booking_id IS NOT NULL),
booked AS (
    SELECT * FROM used
    WHERE event_type = 'booking'
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY "timestamp" NULLS LAST, record_id) = 1
),
cancelled AS (
    SELECT booking_id, min("timestamp") AS cancelled_at, count(*) AS cancellations
    FROM used WHERE event_type = 'cancel_booking' GROUP BY booking_id
)
SELECT booking_id, user_id, location, hotel_id, total_price, "timestamp" AS booked_at, cancelled_at,
    CASE WHEN cancellations IS NULL THEN 'active' WHEN record_id IS NULL THEN 'unmatched' ELSE 'cancelled' END AS status
FROM booked FULL JOIN cancelled USING (booking_id)
