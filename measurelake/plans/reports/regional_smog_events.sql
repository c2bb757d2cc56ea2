WITH RECURSIVE near AS MATERIALIZED (FROM ${station_distances} WHERE distance_m <= 5000),
exceedances AS MATERIALIZED (
    SELECT station_id, pollutant, event_date, avg(value) AS mean,
        row_number() OVER (ORDER BY pollutant, event_date, station_id) AS node
    FROM ${finite_readings} JOIN pollutant_limits USING (pollutant, unit)
    SEMI JOIN near USING (station_id)
    GROUP BY station_id, pollutant, event_date, daily_limit HAVING avg(value) - daily_limit > 1e-9
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM exceedances AS a JOIN near USING (station_id)
    JOIN exceedances AS b ON b.station_id = neighbour_id AND b.pollutant = a.pollutant
    WHERE abs(a.event_date - b.event_date) = if(a.station_id = b.station_id, 1, 0)
), reached (origin, node) AS (
    SELECT node, node FROM exceedances
    UNION
    SELECT origin, other FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT pollutant, min(event_date) AS first_day, arg_min(station_id, node) AS first_station,
    max(event_date) AS last_day, count(DISTINCT station_id) AS stations, count(*) AS station_days,
    max(mean) AS peak_mean
FROM exceedances JOIN (SELECT node, min(origin) AS event_no FROM reached GROUP BY node) USING (node)
GROUP BY pollutant, event_no
