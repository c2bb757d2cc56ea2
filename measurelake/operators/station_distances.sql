-- Every ordered pair of placed stations, each with itself too.
WITH placed AS (
    SELECT station_id, radians(lat) AS north, radians(lon) AS east
    FROM station_catalog WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT a.station_id, b.station_id AS neighbour_id,
    round(2 * 6371000 * asin(least(1, sqrt(sin((b.north - a.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))))::BIGINT AS distance_m
FROM placed AS a, placed AS b
