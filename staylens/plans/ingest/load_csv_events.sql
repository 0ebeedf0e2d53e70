SELECT line_id,
    CASE WHEN NOT is_record THEN 'bad_shape' WHEN "timestamp" IS NULL THEN 'bad_timestamp' ELSE 'ok' END AS status,
    * EXCLUDE (line_id, is_record) REPLACE (${plain_number(total_price)} AS total_price)
FROM ${parsed_csv}
