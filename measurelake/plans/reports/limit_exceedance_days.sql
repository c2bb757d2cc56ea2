WITH hours AS (
    SELECT station_id, pollutant, daily_limit, event_date, hour_start, avg(value) AS mean
    FROM ${finite_readings} JOIN pollutant_limits USING (pollutant, unit)
    WHERE daily_limit NOTNULL GROUP BY ALL
), dates AS (
    SELECT station_id, pollutant, daily_limit, event_date, avg(mean) AS mean, count(*) >= 18 AS valid
    FROM hours GROUP BY 1, 2, 3, 4
)
SELECT station_id, pollutant, daily_limit, count(*) FILTER (valid) AS valid_days,
    count(*) FILTER (valid AND mean - daily_limit > 1e-9) AS days_over,
    max(mean) FILTER (valid) AS worst_daily_mean,
    min(event_date) FILTER (valid AND mean - daily_limit > 1e-9) AS first_day_over
FROM dates GROUP BY ALL
