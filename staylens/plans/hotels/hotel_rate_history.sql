WITH priced AS (
    SELECT hotel_id, room_type, timestamp, record_id, ${plain_number(price)} AS rate
    FROM ${stored_events}
    WHERE event_type = 'add_to_cart' AND hotel_id IS NOT NULL AND room_type IS NOT NULL AND timestamp IS NOT NULL
), counted AS (
    SELECT hotel_id, room_type, timestamp, arg_max(rate, record_id) AS price FROM priced WHERE rate > 0 GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, room_type ORDER BY timestamp)
        - row_number() OVER (PARTITION BY hotel_id, room_type, price ORDER BY timestamp) AS stretch
    FROM counted
)
SELECT hotel_id, room_type, price, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY hotel_id, room_type ORDER BY min(timestamp)) AS valid_to,
    count(*) AS observations
FROM stretches
GROUP BY hotel_id, room_type, price, stretch
