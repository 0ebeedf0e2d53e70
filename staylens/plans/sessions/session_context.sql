WITH marked AS (
    SELECT *,
        max(step) FILTER (event_type = 'search') OVER through AS search_step,
        max(step) FILTER (event_type = 'view_hotel_details' AND hotel_id IS NOT NULL) OVER through AS view_step,
        max(step) FILTER (event_type IN ('booking', 'cancel_booking', 'logout')) OVER earlier AS ending_step
    FROM ${session_events}
    WINDOW through AS (PARTITION BY session_id ORDER BY step),
        earlier AS (PARTITION BY session_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT e.record_id, e.session_id, s.location AS context_location, s.check_in_date AS context_check_in,
    s.check_out_date AS context_check_out, s.num_guests AS context_num_guests,
    CASE WHEN v.step > s.step THEN v.hotel_id END AS context_hotel_id
FROM marked e
LEFT JOIN marked s ON s.session_id = e.session_id AND s.step = e.search_step AND s.step > coalesce(e.ending_step, 0)
LEFT JOIN marked v ON v.session_id = e.session_id AND v.step = e.view_step
