WITH positions AS (
    SELECT station_id, observed_at::DATE AS event_date, lat, lon
    FROM curated_readings WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observed_at::DATE ORDER BY count(*) DESC, lat, lon) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_date)
        - row_number() OVER (PARTITION BY station_id, lat, lon ORDER BY event_date) AS stay
    FROM positions
)
SELECT station_id, min(event_date) AS valid_from,
    lead(min(event_date)) OVER (PARTITION BY station_id ORDER BY min(event_date)) AS valid_to,
    lat, lon, count(*) AS active_days
FROM numbered GROUP BY station_id, lat, lon, stay
