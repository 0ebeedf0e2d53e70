SELECT "timestamp"::DATE AS event_day, count(*) AS events, count(DISTINCT batch_id) AS batches,
    min("timestamp") AS first_event_at, max("timestamp") AS last_event_at
FROM ${stored_events}
GROUP BY event_day
