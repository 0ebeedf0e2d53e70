WITH dated AS (SELECT "timestamp"::DATE AS day, * FROM ${counted_events})
SELECT day, if(event_type = 'booking', 'most_bookings', 'most_searches') AS question, location,
    count(*)::DOUBLE AS answer, count(*) AS based_on
FROM dated
GROUP BY day, event_type, location
QUALIFY row_number() OVER (PARTITION BY day, event_type ORDER BY count(*) DESC, location) = 1
UNION ALL
SELECT day, 'average_stay', location, avg(stay_days), count(*)
FROM dated
WHERE event_type = 'booking' AND stay_days >= 0
GROUP BY day, location
