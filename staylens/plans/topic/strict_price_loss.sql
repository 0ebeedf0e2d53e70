SELECT location, count(*) AS bookings,
    count(total_price) FILTER (price_is_bare) AS bare_prices,
    count(total_price) FILTER (NOT price_is_bare) AS quoted_prices,
    coalesce(sum(total_price) FILTER (price_is_bare), 0) AS strict_sales,
    coalesce(sum(total_price), 0) AS tolerant_sales
FROM ${parsed_messages}
WHERE event_type = 'booking' AND location IS NOT NULL
GROUP BY location
