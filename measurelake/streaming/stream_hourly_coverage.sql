WITH readings AS MATERIALIZED ${delivered_readings}
SELECT date_trunc('hour', observed_at) AS hour_start, pollutant,
    count(DISTINCT (station_id, observed_at)) AS readings, max(observed_at) AS last_observed_at
FROM readings
WHERE NOT late
    AND hour_start + INTERVAL 1 HOUR <= (SELECT max(observed_at) - INTERVAL 120 MINUTE FROM readings)
GROUP BY ALL
