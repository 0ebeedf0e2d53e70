SELECT user_id, count(*) AS events, max(recent) AS peak_events,
    first("timestamp" ORDER BY recent DESC, "timestamp") AS peak_at
FROM (
    SELECT user_id, "timestamp",
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us("timestamp") RANGE 599999999 PRECEDING) AS recent
    FROM ${stored_events}
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
GROUP BY user_id
