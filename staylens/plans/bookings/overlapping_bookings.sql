WITH stays AS (
    SELECT booking_id, user_id, check_in_time::DATE AS check_in, check_out_time::DATE AS check_out
    FROM ${distinct_bookings}
    WHERE NOT is_cancelled AND check_in < check_out
)
SELECT own.*, count(*) AS clashes
FROM stays own
JOIN stays other ON other.user_id = own.user_id AND other.booking_id <> own.booking_id
    AND other.check_in < own.check_out AND own.check_in < other.check_out
GROUP BY ALL
