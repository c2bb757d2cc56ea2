SELECT msg_offset, station_id, pollutant, observed_at, value,
    high - INTERVAL 120 MINUTE AS watermark,
    bool_and(late) OVER (PARTITION BY station_id, pollutant, observed_at) AS lost
FROM ${delivered_readings}
QUALIFY late
