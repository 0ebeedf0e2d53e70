SELECT "timestamp"::DATE AS day, location,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'booking') AS bookings,
    coalesce(sum(total_price) FILTER (event_type = 'booking'), 0) AS sales,
    count(*) FILTER (event_type = 'booking' AND stay_days >= 0) AS stays,
    avg(stay_days) FILTER (event_type = 'booking' AND stay_days >= 0) AS avg_stay_days
FROM ${counted_events}
GROUP BY ALL
