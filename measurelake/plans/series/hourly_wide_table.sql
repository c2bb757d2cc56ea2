SELECT station_id, hour_start,
    avg(value * factor) FILTER (pollutant = 'pm10') AS pm10,
    avg(value * factor) FILTER (pollutant = 'pm25') AS pm25,
    avg(value * factor) FILTER (pollutant = 'no2') AS no2,
    avg(value * factor) FILTER (pollutant = 'o3') AS o3,
    avg(value * factor) FILTER (pollutant = 'so2') AS so2,
    avg(value * factor) FILTER (pollutant = 'co') AS co,
    count(*) AS readings
FROM ${finite_readings} JOIN unit_factors USING (pollutant, unit)
WHERE pollutant IN ('pm10', 'pm25', 'no2', 'o3', 'so2', 'co')
GROUP BY ALL
