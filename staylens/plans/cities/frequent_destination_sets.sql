WITH basket AS (
    SELECT DISTINCT user_id, location FROM raw_events
    WHERE event_type = 'search' AND user_id IS NOT NULL AND location IS NOT NULL
),
member AS (
    SELECT *, count(DISTINCT user_id) OVER () AS baskets, count(*) OVER (PARTITION BY location) AS holders
    FROM basket
    QUALIFY holders >= 3 AND holders * 1000 >= baskets
),
sets AS (
    SELECT a.location AS city_a, b.location AS city_b, NULL AS city_c, a.baskets,
        a.holders / a.baskets * b.holders / a.baskets AS expected
    FROM member a JOIN member b ON a.user_id = b.user_id AND a.location < b.location
    UNION ALL
    SELECT a.location, b.location, c.location, a.baskets,
        a.holders / a.baskets * b.holders / a.baskets * c.holders / a.baskets
    FROM member a
    JOIN member b ON a.user_id = b.user_id AND a.location < b.location
    JOIN member c ON b.user_id = c.user_id AND b.location < c.location
)
SELECT city_a, city_b, city_c, count(*) AS users, users / max(baskets) AS support, support / max(expected) AS lift
FROM sets
GROUP BY city_a, city_b, city_c
HAVING users >= 3 AND users * 1000 >= max(baskets)
