SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at, TIMESTAMP '1970-01-01') AS interval_start,
    count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (object IS NULL) AS unreadable,
    count(*) FILTER (object IS NOT NULL AND "timestamp" IS NULL) AS untimed,
    count(*) FILTER (arrived_at > "timestamp" + INTERVAL 30 MINUTE) AS delayed,
    max(epoch_us(arrived_at) - epoch_us("timestamp")) / 1e6 AS max_delay_seconds
FROM ${parsed_messages}
GROUP BY ALL
