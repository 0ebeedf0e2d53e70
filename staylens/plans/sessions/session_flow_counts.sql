SELECT flow, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT CASE WHEN bool_or(event_type = 'booking') THEN 'browse_and_book'
        WHEN bool_or(event_type = 'search') THEN 'browse_and_leave'
        ELSE 'quick_exit'
    END AS flow
    FROM raw_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
GROUP BY flow
