SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp", TIMESTAMP '1970-01-01') - to_minutes(10 * back) AS "time",
    location AS destination_name,
    count(*) FILTER (event_type = 'search') AS search_volume,
    count(*) FILTER (event_type = 'booking') AS bookings_volume,
    coalesce(sum(total_price) FILTER (event_type = 'booking'), 0) AS sales_volume
FROM (SELECT *, unnest(range(5)) AS back FROM ${counted_events})
GROUP BY ALL
