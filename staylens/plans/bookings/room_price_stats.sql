SELECT location, room_type, count(*) AS prices, min(rate) AS min_price,
    quantile_cont(rate, 0.25) AS p25, quantile_cont(rate, 0.5) AS p50, quantile_cont(rate, 0.75) AS p75,
    max(rate) AS max_price, avg(rate) AS avg_price
FROM (SELECT *, ${plain_number(price)} AS rate FROM raw_events)
WHERE event_type = 'add_to_cart' AND location IS NOT NULL AND room_type IS NOT NULL AND rate > 0
GROUP BY ALL
