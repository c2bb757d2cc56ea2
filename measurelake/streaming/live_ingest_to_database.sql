SELECT station_id, pollutant, value, unit, country, city, location_name, lat, lon, observed_at, source
FROM ${delivered_readings} WHERE NOT late
QUALIFY row_number() OVER (
    PARTITION BY station_id, pollutant, observed_at ORDER BY delivery, msg_offset) = 1
