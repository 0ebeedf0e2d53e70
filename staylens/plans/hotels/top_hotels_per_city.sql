WITH booked AS (
    SELECT location, hotel_id, count(DISTINCT booking_id) AS bookings
    FROM raw_events
    WHERE event_type = 'booking' AND location IS NOT NULL AND hotel_id IS NOT NULL AND booking_id IS NOT NULL
    GROUP BY ALL
)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY bookings DESC, hotel_id))::INTEGER AS position,
    hotel_id, bookings,
    (SELECT count(*) FROM raw_events e WHERE e.hotel_id = b.hotel_id AND event_type = 'view_hotel_details') AS hotel_views,
    (SELECT count(*) FROM raw_events e WHERE e.hotel_id = b.hotel_id AND event_type = 'add_to_cart') AS cart_adds
FROM booked b
QUALIFY position <= 3
