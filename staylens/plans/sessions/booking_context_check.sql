WITH marked AS (
    SELECT *,
        max(step) FILTER (event_type = 'search') OVER earlier AS search_step,
        max(step) FILTER (event_type = 'view_hotel_details' AND hotel_id IS NOT NULL) OVER earlier AS view_step,
        max(step) FILTER (event_type IN ('booking', 'cancel_booking', 'logout')) OVER earlier AS ending_step
    FROM ${session_events}
    WINDOW earlier AS (PARTITION BY session_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT e.record_id, e.event_type,
    CASE WHEN s.step IS NULL THEN 'no_search'
        WHEN e.location IS DISTINCT FROM s.location THEN 'city_differs'
        WHEN e.check_in_date IS DISTINCT FROM s.check_in_date OR e.check_out_date IS DISTINCT FROM s.check_out_date
            THEN 'dates_differ'
        WHEN coalesce(v.step, 0) < s.step THEN 'no_hotel_viewed'
        WHEN e.hotel_id IS DISTINCT FROM v.hotel_id THEN 'hotel_differs'
    END AS problem
FROM marked e
LEFT JOIN marked s ON s.session_id = e.session_id AND s.step = e.search_step AND s.step > coalesce(e.ending_step, 0)
LEFT JOIN marked v ON v.session_id = e.session_id AND v.step = e.view_step
WHERE e.event_type IN ('add_to_cart', 'booking') AND problem IS NOT NULL
