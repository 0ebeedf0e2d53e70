-- The search and booking messages that have a city and a time, each with the start of its window.
SELECT *, ${window_start("timestamp")} AS "time"
FROM ${parsed_messages}
WHERE event_type IN ('search', 'booking') AND location IS NOT NULL AND "timestamp" IS NOT NULL
