SELECT session_id,
    CASE WHEN bool_or(event_type = 'booking') THEN 'browse_and_book'
        WHEN bool_or(event_type = 'search') THEN 'browse_and_leave'
        ELSE 'quick_exit'
    END AS flow,
    count(*) AS events,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'view_hotel_details') AS hotel_views,
    count(*) FILTER (event_type = 'booking') AS bookings,
    min("timestamp") AS started_at,
    (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_seconds
FROM ${stored_events}
WHERE session_id IS NOT NULL
GROUP BY session_id
