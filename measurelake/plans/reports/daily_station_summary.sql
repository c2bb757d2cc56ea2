WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY station_id, pollutant, hour_start) AS weight
    FROM ${finite_readings}
)
SELECT station_id, pollutant, event_date, count(*) AS readings, min(value) AS min_value,
    max(value) AS max_value, count(DISTINCT hour_start)::INT AS hours_covered,
    sum(value * weight) / hours_covered AS mean_value,
    first(observed_at ORDER BY value DESC, observed_at) AS peak_at, hours_covered >= 18 AS complete
FROM weighted GROUP BY 1, 2, 3
