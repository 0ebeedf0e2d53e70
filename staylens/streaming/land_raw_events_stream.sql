SELECT * EXCLUDE (arrived_at, payload, json_value, object, price_is_bare) FROM ${parsed_messages}
