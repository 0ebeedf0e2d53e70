-- Every message with its JSON value, if it has one, and the 16 event fields.
SELECT topic_partition, topic_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload, json_value, object,
    object ->> 'user_id' AS user_id,
    object ->> 'session_id' AS session_id,
    ${iso_time(object ->> 'timestamp')} AS "timestamp",
    CASE object ->> 'event_type'
        WHEN 'search_hotels' THEN 'search' WHEN 'complete_booking' THEN 'booking' ELSE object ->> 'event_type'
    END AS event_type,
    object ->> 'booking_id' AS booking_id,
    object ->> 'check_in_date' AS check_in_date,
    object ->> 'check_out_date' AS check_out_date,
    object ->> 'hotel_id' AS hotel_id,
    object ->> 'item_id' AS item_id,
    object ->> 'location' AS location,
    object ->> 'num_guests' AS num_guests,
    object ->> 'page_url' AS page_url,
    object ->> 'payment_method' AS payment_method,
    object ->> 'price' AS price,
    object ->> 'room_type' AS room_type,
    json_type(object, 'total_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS price_is_bare,
    CASE WHEN price_is_bare THEN try_cast(object ->> 'total_price' AS DOUBLE)
        ELSE ${plain_number(object ->> 'total_price')}
    END AS total_price
FROM (
    SELECT *, CASE WHEN json_type(json_value) = 'OBJECT' THEN json_value END AS object
    FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS json_value FROM topic_messages)
)
