SELECT (row_number() OVER (ORDER BY "timestamp", line_id))::INTEGER AS position,
    line_id, "timestamp", user_id, session_id, event_type
FROM (SELECT *, ${iso_time(timestamp_text)} AS "timestamp" FROM ${parsed_jsonl})
WHERE "timestamp" IS NOT NULL
QUALIFY position <= 10
