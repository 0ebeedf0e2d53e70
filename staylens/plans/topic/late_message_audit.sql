WITH fronted AS (
    SELECT event_type, "timestamp", "time" + INTERVAL 50 MINUTE AS window_end,
        max("timestamp") OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM ${counted_messages}
)
SELECT delay_minutes, count(window_end) AS messages,
    count(*) FILTER ("timestamp" < front - to_minutes(delay_minutes)) AS late_messages,
    count(*) FILTER (window_end <= front - to_minutes(delay_minutes)) AS lost_messages,
    count(*) FILTER (window_end <= front - to_minutes(delay_minutes) AND event_type = 'booking') AS lost_bookings
FROM (VALUES (0), (10), (30), (60), (240), (1440)) delays(delay_minutes)
LEFT JOIN fronted ON true
GROUP BY delay_minutes
