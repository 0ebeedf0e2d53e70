SELECT location, count(*) AS bookings
FROM ${counted_events}
WHERE event_type = 'booking' AND "timestamp" BETWEEN '2025-06-13 00:00:00' AND '2025-06-13 23:59:59'
GROUP BY location
ORDER BY bookings DESC, location
LIMIT 1
