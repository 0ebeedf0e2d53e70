-- Every CSV line but the headers, with the 16 event fields if it is a record of that many.
SELECT line_id, cells IS NOT NULL AS is_record,
    cells[1] AS user_id, cells[2] AS session_id, ${iso_time(cells[3])} AS "timestamp", cells[4] AS event_type,
    cells[5] AS booking_id, cells[6] AS check_in_date, cells[7] AS check_out_date, cells[8] AS hotel_id,
    cells[9] AS item_id, cells[10] AS location, cells[11] AS num_guests, cells[12] AS page_url,
    cells[13] AS payment_method, cells[14] AS price, cells[15] AS room_type, cells[16] AS total_price
FROM (
    SELECT line_id,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){16}') THEN [
            nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS cells
    FROM csv_lines
    WHERE line_text <> 'user_id,session_id,timestamp,event_type,booking_id,check_in_date,check_out_date,hotel_id,'
        || 'item_id,location,num_guests,page_url,payment_method,price,room_type,total_price'
)
