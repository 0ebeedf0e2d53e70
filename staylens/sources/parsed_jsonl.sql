-- The lines that are JSON objects, with their base fields as text and their details if those are an object.
SELECT line_id,
    event ->> 'user_id' AS user_id,
    event ->> 'session_id' AS session_id,
    event ->> 'timestamp' AS timestamp_text,
    event ->> 'event_type' AS event_type,
    CASE WHEN json_type(event, 'event_details') = 'OBJECT' THEN event -> 'event_details' END AS details
FROM (SELECT line_id, try_cast(line_text AS JSON) AS event FROM jsonl_lines)
WHERE json_type(event) = 'OBJECT'
