WITH RECURSIVE steps(step_no, step_name) AS (
    VALUES (1, 'page_view'), (2, 'search'), (3, 'add_to_cart'), (4, 'view_cart'), (5, 'start_checkout'),
        (6, 'add_payment_info'), (7, 'booking')
),
taken AS (SELECT session_id, step, step_no FROM ${session_events} JOIN steps ON event_type = step_name),
reached AS (
    SELECT session_id, step_no, min(step) AS step FROM taken WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT t.session_id, t.step_no, min(t.step)
    FROM reached r JOIN taken t ON t.session_id = r.session_id AND t.step_no = r.step_no + 1 AND t.step > r.step
    GROUP BY ALL
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS share_of_previous
FROM (SELECT step_no, step_name, count(session_id) AS sessions FROM steps LEFT JOIN reached USING (step_no) GROUP BY ALL)
