WITH viewed AS (
    SELECT session_id, hotel_id, count(*) OVER (PARTITION BY hotel_id) AS sessions
    FROM raw_events
    WHERE event_type = 'view_hotel_details' AND session_id IS NOT NULL AND hotel_id IS NOT NULL
    GROUP BY session_id, hotel_id
)
SELECT own.hotel_id,
    (row_number() OVER (PARTITION BY own.hotel_id ORDER BY count(*) DESC, other.hotel_id))::INTEGER AS position,
    other.hotel_id AS other_hotel_id, count(*) AS shared_sessions,
    count(*) / (max(own.sessions) + max(other.sessions) - count(*)) AS jaccard
FROM viewed own JOIN viewed other ON other.session_id = own.session_id AND other.hotel_id <> own.hotel_id
GROUP BY own.hotel_id, other.hotel_id
QUALIFY position <= 5
