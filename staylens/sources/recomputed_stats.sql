-- The statistics per window and city, computed from the raw store.
SELECT ${window_start("timestamp")} AS "time", location AS destination_name,
    count(*) FILTER (event_type = 'search') AS search_volume,
    count(*) FILTER (event_type = 'booking') AS bookings_volume,
    coalesce(sum(total_price) FILTER (event_type = 'booking'), 0) AS sales_volume
FROM ${counted_events}
GROUP BY ALL
