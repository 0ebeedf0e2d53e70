WITH sized AS (SELECT *, count(*) OVER (PARTITION BY event_type) AS type_events FROM ${parsed_jsonl})
SELECT event_type, entry.key AS detail_key, count(*) AS events, count(*) FILTER (entry.type = 'NULL') AS null_values,
    count(*) / max(type_events) AS share
FROM sized, json_each(details) entry
GROUP BY ALL
