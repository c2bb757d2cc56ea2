WITH timed AS (
    SELECT *, timezone(CASE country WHEN 'NL' THEN 'Europe/Amsterdam' WHEN 'DE' THEN 'Europe/Berlin'
                       ELSE 'Europe/Warsaw' END, observed_at) AS clock
    FROM ${finite_readings} WHERE unit = 'ug/m3' AND country IN ('NL', 'DE', 'PL')
), means AS (
    SELECT country, pollutant, isodow(clock) >= 6 AS weekend, hour(clock)::INT AS local_hour,
        station_id, count(*) AS readings, avg(value) AS mean
    FROM timed GROUP BY ALL
)
SELECT country, pollutant, weekend, local_hour, sum(readings)::BIGINT AS readings,
    count(*) AS stations, avg(mean) AS mean_value
FROM means GROUP BY ALL
