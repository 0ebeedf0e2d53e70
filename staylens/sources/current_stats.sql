-- The latest version of each window and city in the change log.
SELECT make_timestamp(epoch_us("time")) AS "time", destination_name,
    search_volume, bookings_volume, sales_volume, batch_id,
    count(DISTINCT batch_id) OVER (PARTITION BY "time", destination_name) AS versions
FROM city_stats_log
QUALIFY row_number() OVER (PARTITION BY "time", destination_name ORDER BY batch_id DESC) = 1
