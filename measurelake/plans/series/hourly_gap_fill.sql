WITH hours AS (
    SELECT station_id, pollutant, hour_start, avg(value) AS value, count(*) AS readings
    FROM ${finite_readings} GROUP BY 1, 2, 3
), spans AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span,
        lead(value) OVER series AS next_value
    FROM hours WINDOW series AS (PARTITION BY station_id, pollutant ORDER BY hour_start)
)
SELECT *, false AS interpolated FROM hours
UNION ALL
SELECT station_id, pollutant, hour_start + to_hours(step),
    value + (next_value - value) * step / span, 0, true
FROM spans JOIN range(1, 4) AS steps (step) ON step < span AND span <= 4
