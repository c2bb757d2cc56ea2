WITH raw AS (
    SELECT *, coalesce(station_id, pollutant, unit, country, city, location_name, timestamp, source)
        IS NULL AND coalesce(value, lat, lon) IS NULL AS undecodable
    FROM ${decode_messages}
)
SELECT msg_offset, broker_ts,
    CASE WHEN undecodable THEN 'undecodable' WHEN station_id IS NULL THEN 'no_station'
        WHEN pollutant IS NULL THEN 'no_pollutant' WHEN observed_at IS NULL THEN 'bad_time'
        WHEN value IS NULL THEN 'no_value' ELSE 'negative_value' END AS reason,
    octet_length(payload) AS payload_bytes
FROM ${normalized_raw} JOIN topic_messages USING (msg_offset)
WHERE NOT valid
