WITH used AS (SELECT * FROM ${counted_events} WHERE user_id IS NOT NULL)
SELECT b.record_id, count(s.record_id) AS searches_before,
    last(s.record_id ORDER BY s."timestamp", s.record_id) AS last_search_id,
    min(epoch_us(b."timestamp") - epoch_us(s."timestamp")) / 1e6 AS seconds_since_last,
    max(epoch_us(b."timestamp") - epoch_us(s."timestamp")) / 1e6 AS seconds_since_first
FROM used b
LEFT JOIN (SELECT * FROM used WHERE event_type = 'search') s
    ON s.user_id = b.user_id AND s.location = b.location AND s."timestamp" <= b."timestamp"
WHERE b.event_type = 'booking'
GROUP BY b.record_id
