SELECT location, count(*) AS raw_rows, count(*) FILTER ("timestamp" IS NULL) AS untimed_rows,
    count(DISTINCT "time") FILTER (event_type IN ('search', 'booking')) AS windows,
    count("time") FILTER (event_type = 'search') AS search_volume,
    count("time") FILTER (event_type = 'booking') AS bookings_volume
FROM (SELECT *, CASE WHEN location IS NOT NULL THEN ${window_start("timestamp")} END AS "time" FROM ${parsed_messages})
GROUP BY location
