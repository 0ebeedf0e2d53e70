SELECT record_id, user_id, session_id, "timestamp", event_type,
    concat_ws(',',
        if(booking_id IS NULL, NULL, 'booking_id'),
        if(check_in_date IS NULL, NULL, 'check_in_date'),
        if(check_out_date IS NULL, NULL, 'check_out_date'),
        if(hotel_id IS NULL, NULL, 'hotel_id'),
        if(item_id IS NULL, NULL, 'item_id'),
        if(location IS NULL, NULL, 'location'),
        if(num_guests IS NULL, NULL, 'num_guests'),
        if(page_url IS NULL, NULL, 'page_url'),
        if(payment_method IS NULL, NULL, 'payment_method'),
        if(price IS NULL, NULL, 'price'),
        if(room_type IS NULL, NULL, 'room_type'),
        if(isfinite(total_price), 'total_price', NULL)
    ) AS detail_keys,
    location, page_url, if(isfinite(total_price), total_price, NULL) AS total_price
FROM ${stored_events}
