SELECT location, count(*) AS searches
FROM ${counted_events}
WHERE event_type = 'search' AND "timestamp" BETWEEN '2025-06-13 00:00:00' AND '2025-06-13 23:59:59'
GROUP BY location
ORDER BY searches DESC, location
LIMIT 1
