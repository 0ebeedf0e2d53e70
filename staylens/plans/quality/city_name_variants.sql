SELECT location, events,
    first(location) OVER (city ORDER BY events DESC, location) AS usual_name,
    count(*) OVER city AS spellings,
    (sum(events) OVER city)::BIGINT AS city_events
FROM (SELECT location, count(*) AS events FROM raw_events WHERE trim(location, ' ') <> '' GROUP BY location)
WINDOW city AS (PARTITION BY lower(nfc_normalize(trim(location, ' '))))
