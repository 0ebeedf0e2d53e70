WITH texts AS (
    SELECT * EXCLUDE (record_id, batch_id) REPLACE (
        epoch_us("timestamp")::VARCHAR AS "timestamp", if(total_price = 0, '0', total_price::VARCHAR) AS total_price
    )
    FROM raw_events
)
SELECT event_type, field_name, count(*) AS events,
    count(*) FILTER (cell IS NULL) AS null_values,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_values,
    count(DISTINCT cell) AS distinct_values,
    count(*) FILTER (NOT regexp_full_match(cell, ' *')) / count(*) AS filled_share
FROM texts UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (event_type))))
GROUP BY ALL
