WITH summary AS (
    SELECT session_id, count(*) AS events, max("timestamp") AS last_seen,
        last(event_type ORDER BY step) AS last_event_type,
        coalesce(max(step) FILTER (event_type = 'search'), 0) AS search_step,
        coalesce(max(step) FILTER (event_type IN ('booking', 'cancel_booking', 'logout')), 0) AS ending_step,
        max(step) FILTER (event_type = 'view_hotel_details' AND hotel_id IS NOT NULL) AS view_step,
        last(location ORDER BY step) FILTER (event_type = 'search') AS searched,
        last(hotel_id ORDER BY step) FILTER (event_type = 'view_hotel_details' AND hotel_id IS NOT NULL) AS viewed
    FROM ${session_events}
    GROUP BY session_id
)
SELECT session_id, events, last_seen, last_event_type, search_step > ending_step AS searching,
    CASE WHEN searching THEN searched END AS current_location,
    CASE WHEN searching AND view_step > search_step THEN viewed END AS current_hotel_id
FROM summary
