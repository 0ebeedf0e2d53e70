-- The raw store with its times in UTC and its stay dates parsed.
SELECT *, floor((epoch_us(check_out_time) - epoch_us(check_in_time)) / 86400e6)::BIGINT AS stay_days
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp"),
        ${iso_time(check_in_date)} AS check_in_time,
        ${iso_time(check_out_date)} AS check_out_time
    FROM raw_events
)
