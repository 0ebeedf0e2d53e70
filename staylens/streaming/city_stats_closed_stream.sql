SELECT "time", location AS destination_name,
    count(*) FILTER (event_type = 'search') AS search_volume,
    count(*) FILTER (event_type = 'booking') AS bookings_volume,
    coalesce(sum(total_price) FILTER (event_type = 'booking'), 0) AS sales_volume
FROM ${counted_messages}
GROUP BY "time", location
QUALIFY "time" + INTERVAL 80 MINUTE <= max(max("timestamp")) OVER ()
