WITH marked AS (
    SELECT user_id, "timestamp", event_type,
        "timestamp" > lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") + INTERVAL 30 MINUTE AS is_new
    FROM ${stored_events}
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'booking') AS bookings
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM marked)
GROUP BY user_id, visit
