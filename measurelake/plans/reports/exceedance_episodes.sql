WITH hours AS (
    SELECT station_id, pollutant, hour_start, avg(value) AS mean,
        hour_start - to_hours(row_number() OVER (
            PARTITION BY station_id, pollutant ORDER BY hour_start)) AS run
    FROM ${finite_readings} JOIN pollutant_limits USING (pollutant, unit)
    GROUP BY station_id, pollutant, hour_start, hourly_limit
    HAVING avg(value) - hourly_limit > 1e-9
)
SELECT station_id, pollutant, min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*) AS duration_hours,
    max(mean) AS peak_value, avg(mean) AS mean_value
FROM hours GROUP BY station_id, pollutant, run HAVING count(*) >= 3
