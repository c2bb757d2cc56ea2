WITH fields AS (
    SELECT *, CASE WHEN json_type = 'number' OR text IN ('NaN', 'Infinity', '-Infinity')
                   THEN try_cast(text AS DOUBLE) END AS number
    FROM ${message_fields}
)
SELECT msg_offset,
    max(text) FILTER (name = 'station_id') AS station_id,
    max(text) FILTER (name = 'pollutant') AS pollutant,
    max(number) FILTER (name = 'value') AS value,
    max(text) FILTER (name = 'unit') AS unit,
    max(text) FILTER (name = 'country') AS country,
    max(text) FILTER (name = 'city') AS city,
    max(text) FILTER (name = 'location_name') AS location_name,
    max(number) FILTER (name = 'lat') AS lat,
    max(number) FILTER (name = 'lon') AS lon,
    max(text) FILTER (name = 'timestamp') AS timestamp,
    max(text) FILTER (name = 'source') AS source
FROM topic_messages LEFT JOIN fields USING (msg_offset)
GROUP BY msg_offset
