SELECT "timestamp"::DATE AS day, location, count(*) AS bookings, count(*) FILTER (is_cancelled) AS cancelled,
    avg(is_cancelled::INTEGER) AS cancel_rate,
    coalesce(sum(total_price), 0) AS gross_sales,
    coalesce(sum(total_price) FILTER (NOT is_cancelled), 0) AS net_sales
FROM ${distinct_bookings}
WHERE location IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
