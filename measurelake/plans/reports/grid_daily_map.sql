WITH means AS (
    SELECT event_date, pollutant, floor(lat * 4)::INT AS cell_row, floor(lon * 4)::INT AS cell_col,
        station_id, count(*) AS readings, avg(value) AS mean, max(value) AS high
    FROM ${finite_readings}
    WHERE unit = 'ug/m3' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT event_date, pollutant, cell_row, cell_col, sum(readings)::BIGINT AS readings,
    count(*) AS stations, avg(mean) AS mean_value, max(high) AS max_value
FROM means GROUP BY ALL
