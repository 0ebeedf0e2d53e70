SELECT slice_no, TIMESTAMP '2025-06-13 10:00:00' + to_seconds(5 * slice_no) AS release_time, count(*) AS events,
    (sum(count(*)) OVER (ORDER BY slice_no))::BIGINT AS events_so_far
FROM (
    SELECT (epoch_us("timestamp") - epoch_us(min("timestamp") OVER ()) + 4999999) // 5000000 AS slice_no
    FROM ${parsed_csv}
    WHERE "timestamp" IS NOT NULL
)
GROUP BY slice_no
