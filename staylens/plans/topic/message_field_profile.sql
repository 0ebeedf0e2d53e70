SELECT entry.key AS field_name,
    CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN entry.type = 'VARCHAR' THEN 'string'
        ELSE lower(entry.type)
    END AS value_kind,
    count(*) AS messages, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    entry.key IN (
        'user_id', 'session_id', 'timestamp', 'event_type', 'booking_id', 'check_in_date', 'check_out_date', 'hotel_id',
        'item_id', 'location', 'num_guests', 'page_url', 'payment_method', 'price', 'room_type', 'total_price'
    ) AS in_schema
FROM (SELECT arrived_at, object FROM ${parsed_messages}), json_each(object) entry
GROUP BY ALL
