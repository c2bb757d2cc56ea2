WITH RECURSIVE polish AS (
    SELECT 0 AS sweep, country, pollutant, station_id, event_date, ln(avg(value)) AS y,
        0::DOUBLE AS effect
    FROM ${finite_readings} WHERE value > 0 AND unit = 'ug/m3' AND country <> ''
    GROUP BY country, pollutant, station_id, event_date
    UNION ALL
    SELECT sweep + 1, country, pollutant, station_id, event_date, y,
        median(y - day_effect) OVER (PARTITION BY country, pollutant, station_id)
    FROM (SELECT *, median(y - effect) OVER (PARTITION BY country, pollutant, event_date) AS day_effect
          FROM polish WHERE sweep < 10)
)
SELECT country, pollutant, station_id, count(*) AS active_days, exp(max(effect)) AS level_factor
FROM polish WHERE sweep = 10 GROUP BY ALL
