SELECT station_id, pollutant, observed_at, value, unit, location_name, lat, lon, msg_offset
FROM ${credible_messages}
QUALIFY row_number() OVER (
    PARTITION BY station_id, pollutant ORDER BY observed_at DESC, msg_offset DESC) = 1
