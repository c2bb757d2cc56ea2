SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, country, pollutant,
    count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, observed_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM ${finite_readings} WHERE unit = 'ug/m3'
)
GROUP BY ALL
