WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY observed_at, id) AS recency,
        lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS placed
    FROM curated_readings
)
SELECT station_id, arg_max(country, recency) FILTER (country <> '') AS country,
    arg_max(city, recency) FILTER (city <> '') AS city,
    arg_max(location_name, recency) FILTER (location_name <> '') AS location_name,
    arg_max(lat, recency) FILTER (placed) AS lat, arg_max(lon, recency) FILTER (placed) AS lon,
    string_agg(DISTINCT pollutant, ',' ORDER BY pollutant) AS pollutants, count(*) AS readings,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM ranked GROUP BY station_id
