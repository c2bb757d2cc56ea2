SELECT * EXCLUDE (msg_offset, broker_ts, delivery, event_date)
FROM ${clean_messages}
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY station_id, pollutant, observed_at)
