WITH stays AS (
    SELECT location, total_price, check_in_time::DATE AS check_in, check_out_time::DATE - check_in AS nights
    FROM ${distinct_bookings}
    WHERE NOT is_cancelled AND location IS NOT NULL AND nights > 0
)
SELECT location, check_in + night_no::INTEGER AS night, count(*) AS bookings,
    coalesce(sum(total_price / nights), 0) AS revenue
FROM (SELECT *, unnest(range(nights)) AS night_no FROM stays)
GROUP BY ALL
