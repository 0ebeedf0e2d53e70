WITH used AS (SELECT * FROM ${counted_events})
SELECT s.record_id AS search_record_id, b.record_id AS booking_record_id, location,
    (epoch_us(b."timestamp") - epoch_us(s."timestamp")) / 1e6 AS seconds_between
FROM used s JOIN used b USING (session_id, location)
WHERE s.event_type = 'search' AND b.event_type = 'booking' AND seconds_between BETWEEN 0 AND 3600
