-- The CSV records, moved in time so that the earliest falls on the fixed anchor.
SELECT * EXCLUDE (is_record) REPLACE (
    TIMESTAMP '2025-06-13 10:00:00' + to_microseconds(epoch_us("timestamp") - epoch_us(min("timestamp") OVER ()))
        AS "timestamp"
)
FROM ${parsed_csv}
WHERE is_record
