WITH variants AS (
    SELECT station_id, first(station_id) OVER (family ORDER BY count(*) DESC, station_id) AS main_id,
        count(*) AS readings
    FROM curated_readings GROUP BY station_id
    WINDOW family AS (PARTITION BY lower(trim(station_id, ' ' || chr(9))))
    QUALIFY count(*) OVER family > 1
)
SELECT variants.*, count(main.id) FILTER (main.id <> own.id) AS clashing_readings
FROM variants JOIN curated_readings AS own USING (station_id)
LEFT JOIN curated_readings AS main ON main.station_id = main_id
    AND main.pollutant = own.pollutant AND main.observed_at = own.observed_at
GROUP BY ALL
