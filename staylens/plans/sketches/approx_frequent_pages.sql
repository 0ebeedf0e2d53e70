SELECT split_part(page_url, '?', 1) AS page, count(*) AS hits
FROM raw_events
WHERE page_url IS NOT NULL
GROUP BY page
QUALIFY hits * 1000 >= sum(hits) OVER ()
