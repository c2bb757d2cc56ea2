SELECT * EXCLUDE (msg_offset, broker_ts, delivery) REPLACE (nullif(country, '') AS country)
FROM ${clean_messages}
