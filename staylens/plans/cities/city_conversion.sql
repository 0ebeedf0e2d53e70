WITH used AS (SELECT * FROM ${counted_events} WHERE session_id IS NOT NULL),
searching AS (
    SELECT session_id, location, min("timestamp") AS since FROM used WHERE event_type = 'search' GROUP BY ALL
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM used b
        WHERE b.event_type = 'booking' AND b.session_id = s.session_id AND b.location = s.location
            AND b."timestamp" >= s.since
    ) AS converts
    FROM searching s
)
SELECT since::DATE AS day, location, count(*) AS searching_sessions, count(*) FILTER (converts) AS booking_sessions,
    avg(converts::INTEGER) AS conversion
FROM judged
GROUP BY ALL
