SELECT topic_partition, count(*) AS messages, count(json_value) AS decoded, messages - decoded AS undecodable,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM ${parsed_messages}
GROUP BY topic_partition
