WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, pollutant ORDER BY observed_at)
        - row_number() OVER (PARTITION BY station_id, pollutant, value ORDER BY observed_at) AS run
    FROM ${finite_readings}
)
SELECT station_id, pollutant, min(observed_at) AS run_start, max(observed_at) AS run_end, value,
    count(*) AS readings
FROM numbered GROUP BY station_id, pollutant, value, run HAVING count(*) >= 6
