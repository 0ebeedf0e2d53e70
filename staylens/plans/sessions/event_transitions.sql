WITH neighbours AS (
    SELECT event_type AS from_type, lead(event_type) OVER in_order AS to_type,
        (epoch_us(lead("timestamp") OVER in_order) - epoch_us("timestamp")) / 1e6 AS gap
    FROM ${session_events}
    WHERE event_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY step)
)
SELECT from_type, to_type, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
    avg(gap) AS avg_seconds, median(gap) AS median_seconds
FROM neighbours
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type
