SELECT location, avg(stay_days) AS avg_stay_days, count(*) AS stays
FROM ${counted_events}
WHERE event_type = 'booking' AND stay_days >= 0
    AND "timestamp" BETWEEN '2025-06-13 00:00:00' AND '2025-06-13 23:59:59'
GROUP BY location
ORDER BY avg_stay_days DESC, location
LIMIT 1
