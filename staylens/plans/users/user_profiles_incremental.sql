SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'booking') AS bookings,
    coalesce(sum(total_price) FILTER (event_type = 'booking'), 0) AS sales,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    last(location ORDER BY "timestamp", record_id)
        FILTER (event_type = 'search' AND location IS NOT NULL AND "timestamp" IS NOT NULL) AS last_city
FROM ${stored_events}
WHERE user_id IS NOT NULL
GROUP BY user_id
