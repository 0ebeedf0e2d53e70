-- The UTC time named by an ISO date with an optional time and offset, else null.
CASE WHEN regexp_full_match($argument,
        '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:[0-5]\d)?)?')
    AND NOT starts_with($argument, '0000')
THEN try_cast(regexp_replace($argument, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP)
    - coalesce(try_cast(ltrim(regexp_extract($argument, '[+-]\d{2}:\d{2}$'), '+') || ':00' AS INTERVAL), to_hours(0))
END
