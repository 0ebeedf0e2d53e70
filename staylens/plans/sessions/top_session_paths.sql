WITH changes AS (
    SELECT session_id, step, event_type
    FROM ${session_events}
    WHERE event_type IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY session_id ORDER BY step)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INTEGER AS position, path, count(*) AS sessions,
    count(*) / sum(count(*)) OVER () AS share
FROM (SELECT string_agg(event_type, '>' ORDER BY step) AS path FROM changes GROUP BY session_id)
GROUP BY path
QUALIFY position <= 50
