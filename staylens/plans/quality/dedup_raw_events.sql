SELECT min(record_id) AS record_id, session_id, "timestamp", event_type,
    count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM ${stored_events}
GROUP BY user_id, session_id, "timestamp", event_type, booking_id, check_in_date, check_out_date, hotel_id,
    item_id, location, num_guests, page_url, payment_method, price, room_type, total_price
