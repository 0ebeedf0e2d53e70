SELECT location, count(*) AS stays, sum(stay_days)::BIGINT AS total_days,
    total_days / stays AS avg_stay_days, printf('%.2f', avg_stay_days) AS avg_text
FROM ${counted_events}
WHERE event_type = 'booking' AND stay_days >= 0
    AND "timestamp" BETWEEN '2025-06-13 00:00:00' AND '2025-06-13 23:59:59'
GROUP BY location
