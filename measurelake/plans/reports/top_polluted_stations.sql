SELECT event_date, country, pollutant,
    (row_number() OVER (PARTITION BY event_date, country, pollutant
                        ORDER BY round(avg(value), 6) DESC, station_id))::INT AS rank_no,
    station_id, count(*) AS readings, avg(value) AS mean_value
FROM ${finite_readings} WHERE unit = 'ug/m3' AND country <> ''
GROUP BY event_date, country, pollutant, station_id HAVING count(*) >= 12
QUALIFY rank_no <= 10
