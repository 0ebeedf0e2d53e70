SELECT
    CASE WHEN day IS NULL THEN if(destination_name IS NULL, 'total', 'city')
        ELSE if(destination_name IS NULL, 'day', 'day_city')
    END AS level,
    *, bookings_volume / nullif(search_volume, 0) AS bookings_per_search
FROM (
    SELECT "time"::DATE AS day, destination_name, count(*) AS windows,
        sum(search_volume)::BIGINT AS search_volume,
        sum(bookings_volume)::BIGINT AS bookings_volume,
        sum(sales_volume) AS sales_volume
    FROM ${current_stats}
    GROUP BY CUBE (day, destination_name)
)
WHERE windows > 0
