SELECT record_id, "timestamp"::DATE AS event_day, check_in_time::DATE AS check_in, check_out_time::DATE AS check_out,
    stay_days::INTEGER AS stay_days, guests AS num_guests, rate AS price,
    (check_in_date IS NOT NULL AND check_in_time IS NULL)::INTEGER
        + (check_out_date IS NOT NULL AND check_out_time IS NULL)::INTEGER
        + (typed.num_guests IS NOT NULL AND guests IS NULL)::INTEGER
        + (typed.price IS NOT NULL AND rate IS NULL)::INTEGER AS bad_fields
FROM (
    SELECT *, ${plain_number(price)} AS rate,
        CASE WHEN regexp_full_match(num_guests, '-?[0-9]{1,9}') THEN try_cast(num_guests AS INTEGER) END AS guests
    FROM ${stored_events}
) typed
