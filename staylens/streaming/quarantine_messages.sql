SELECT topic_partition, topic_offset, coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes,
    CASE WHEN payload_bytes = 0 THEN 'empty'
        WHEN json_value IS NULL THEN 'not_json'
        WHEN object IS NULL THEN 'not_object'
        WHEN "timestamp" IS NULL THEN 'bad_timestamp'
        WHEN event_type IS NULL OR event_type NOT IN (
            'page_view', 'search', 'view_hotel_details', 'add_to_cart', 'remove_from_cart', 'view_cart',
            'start_checkout', 'add_payment_info', 'booking', 'cancel_booking', 'view_booking_history', 'logout'
        ) THEN 'unknown_event_type'
        WHEN event_type IN ('search', 'booking') AND location IS NULL THEN 'missing_city'
        WHEN event_type = 'booking' AND total_price IS NULL THEN 'bad_total_price'
    END AS reason
FROM ${parsed_messages}
WHERE reason IS NOT NULL
