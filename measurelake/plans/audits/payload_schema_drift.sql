SELECT name AS field_name, json_type,
    name IN ('station_id', 'pollutant', 'value', 'unit', 'country', 'city', 'location_name', 'lat',
             'lon', 'timestamp', 'source') AS declared,
    count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM ${message_fields} JOIN topic_messages USING (msg_offset)
GROUP BY ALL
