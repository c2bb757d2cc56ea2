WITH means AS (
    SELECT station_id, pollutant, event_date, avg(value) AS mean
    FROM ${finite_readings} WHERE unit = 'ug/m3' GROUP BY ALL
), neighbours AS (SELECT *, 1 / greatest(distance_m, 100) ** 2 AS weight FROM ${nearest_stations})
SELECT own.station_id, own.pollutant, own.event_date, own.mean AS own_mean,
    count(other.mean)::INT AS neighbours_used,
    sum(weight * other.mean) / sum(weight) FILTER (other.mean NOTNULL) AS neighbour_mean
FROM means AS own
LEFT JOIN neighbours USING (station_id)
LEFT JOIN means AS other ON other.station_id = neighbour_id
    AND other.pollutant = own.pollutant AND other.event_date = own.event_date
GROUP BY ALL
