SELECT line_id, row_number() OVER (ORDER BY "timestamp" NULLS LAST, line_id) AS position,
    "timestamp", session_id, event_type
FROM ${parsed_csv}
WHERE is_record
