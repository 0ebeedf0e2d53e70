WITH directory AS (
    SELECT hotel_id, location AS hotel_city
    FROM raw_events
    WHERE event_type IN ('add_to_cart', 'booking') AND hotel_id IS NOT NULL AND location IS NOT NULL
    GROUP BY hotel_id, location
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY count(*) DESC, location) = 1
)
SELECT topic_partition, topic_offset, session_id, hotel_id, "timestamp", hotel_city
FROM ${parsed_messages} LEFT JOIN directory USING (hotel_id)
WHERE event_type = 'view_hotel_details'
