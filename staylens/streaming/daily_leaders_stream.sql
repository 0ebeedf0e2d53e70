SELECT "timestamp"::DATE AS day, event_type,
    (row_number() OVER (PARTITION BY day, event_type ORDER BY count(*) DESC, location))::INTEGER AS position,
    location, count(*) AS events
FROM ${counted_events}
GROUP BY day, event_type, location
QUALIFY position <= 3
