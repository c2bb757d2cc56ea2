WITH windows AS (
    SELECT station_id, pollutant, event_date, avg(avg(value)) OVER eight_hours AS mean
    FROM ${finite_readings} GROUP BY station_id, pollutant, event_date, hour_start
    WINDOW eight_hours AS (PARTITION BY station_id, pollutant ORDER BY hour_start
                           RANGE INTERVAL 7 HOUR PRECEDING)
    QUALIFY count(*) OVER eight_hours >= 6
)
SELECT station_id, pollutant, event_date, max(mean) AS max_8h_mean, count(*)::INT AS valid_windows
FROM windows GROUP BY ALL
