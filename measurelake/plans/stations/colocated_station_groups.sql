WITH RECURSIVE links AS MATERIALIZED (FROM ${station_distances} WHERE distance_m <= 200),
reached (origin, station_id) AS (
    SELECT station_id, station_id FROM station_catalog
    UNION
    SELECT origin, neighbour_id FROM reached JOIN links USING (station_id)
)
SELECT origin AS station_id, min(reached.station_id) AS site_id, count(*) AS site_stations
FROM reached GROUP BY origin
