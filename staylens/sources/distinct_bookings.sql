-- The first stored record of each booking, and whether it was ever cancelled.
SELECT *, EXISTS (
    SELECT 1 FROM raw_events c WHERE c.event_type = 'cancel_booking' AND c.booking_id = b.booking_id
) AS is_cancelled
FROM ${stored_events} b
WHERE event_type = 'booking' AND booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY record_id) = 1
