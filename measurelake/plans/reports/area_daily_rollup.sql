WITH means AS (
    SELECT station_id, pollutant, event_date, count(*) AS readings, avg(value) AS mean
    FROM ${finite_readings} WHERE unit = 'ug/m3' GROUP BY ALL
)
SELECT event_date, pollutant,
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS area_level,
    country, city, count(*) AS stations, sum(readings)::BIGINT AS readings,
    avg(mean) AS mean_value, max(mean) AS worst_value
FROM means LEFT JOIN station_catalog USING (station_id)
GROUP BY event_date, pollutant, ROLLUP (country, city)
