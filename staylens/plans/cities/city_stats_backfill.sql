SELECT "time", destination_name,
    coalesce(fresh.search_volume, kept.search_volume) AS search_volume,
    coalesce(fresh.bookings_volume, kept.bookings_volume) AS bookings_volume,
    coalesce(fresh.sales_volume, kept.sales_volume) AS sales_volume,
    CASE WHEN fresh.search_volume IS NULL THEN 'kept' WHEN kept.search_volume IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM ${current_stats} kept
FULL JOIN ${recomputed_stats} fresh USING ("time", destination_name)
