WITH searched AS (SELECT * FROM ${recomputed_stats} WHERE search_volume > 0),
history AS (
    SELECT own."time", own.destination_name, own.search_volume, coalesce(earlier.search_volume, 0) AS earlier_volume
    FROM (SELECT *, unnest(range(1, 13)) AS back FROM searched) own
    LEFT JOIN searched earlier
        ON earlier.destination_name = own.destination_name AND earlier."time" = own."time" - to_minutes(50 * own.back)
)
SELECT "time", destination_name, search_volume, avg(earlier_volume) AS baseline,
    (search_volume - avg(earlier_volume)) / nullif(stddev_pop(earlier_volume), 0) AS z_score
FROM history
GROUP BY "time", destination_name, search_volume
