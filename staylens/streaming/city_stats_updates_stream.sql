WITH used AS (SELECT arrived_at::DATE AS arrival_day, * FROM ${counted_messages}),
batches AS (
    SELECT arrival_day,
        max(max("timestamp")) OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS front
    FROM (SELECT DISTINCT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day FROM topic_messages)
    LEFT JOIN used USING (arrival_day)
    GROUP BY arrival_day
)
SELECT arrival_day, "time", location AS destination_name,
    (sum(count(*) FILTER (event_type = 'search')) OVER so_far)::BIGINT AS search_volume,
    (sum(count(*) FILTER (event_type = 'booking')) OVER so_far)::BIGINT AS bookings_volume,
    coalesce(sum(sum(total_price) FILTER (event_type = 'booking')) OVER so_far, 0) AS sales_volume
FROM used JOIN batches USING (arrival_day)
WHERE front IS NULL OR "time" + INTERVAL 80 MINUTE > front
GROUP BY arrival_day, "time", location
WINDOW so_far AS (PARTITION BY "time", location ORDER BY arrival_day)
