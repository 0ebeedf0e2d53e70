WITH used AS (SELECT * FROM ${session_events})
SELECT *, bookings / sum(bookings) OVER (PARTITION BY day) AS share
FROM (
    SELECT b."timestamp"::DATE AS day, p.payment_method, count(*) AS bookings, coalesce(sum(b.total_price), 0) AS sales
    FROM (SELECT * FROM used WHERE event_type = 'booking') b
    ASOF LEFT JOIN (SELECT * FROM used WHERE event_type = 'add_payment_info') p
        ON p.session_id = b.session_id AND b.step > p.step
    GROUP BY ALL
)
