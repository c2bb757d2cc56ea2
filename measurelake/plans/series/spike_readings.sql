WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY station_id, pollutant, event_date) AS day_median
    FROM ${finite_readings}
)
SELECT id, station_id, pollutant, observed_at, value, day_median,
    median(abs(value - day_median)) OVER same_day AS day_mad
FROM centred
WINDOW same_day AS (PARTITION BY station_id, pollutant, event_date)
QUALIFY count(*) OVER same_day >= 12 AND day_mad > 0
    AND abs(value - day_median) - 6 * day_mad > 1e-9
