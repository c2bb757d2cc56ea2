WITH usable AS (FROM ${finite_readings} WHERE value > 0 AND unit = 'ug/m3'),
coarse AS (
    SELECT id, station_id, observed_at, country, value AS pm10, pm25
    FROM usable
    LEFT JOIN (SELECT station_id, observed_at, value AS pm25 FROM usable WHERE pollutant = 'pm25')
        USING (station_id, observed_at)
    WHERE pollutant = 'pm10'
), models AS (
    SELECT country, count(*) AS pairs, count(*) >= 30 AND count(DISTINCT pm10) > 1 AS fitted,
        regr_slope(ln(pm25), ln(pm10)) AS slope, regr_intercept(ln(pm25), ln(pm10)) AS intercept
    FROM coarse WHERE pm25 NOTNULL AND country <> '' GROUP BY country
)
SELECT id, station_id, observed_at, country, pm10, coalesce(pairs, 0) AS training_pairs,
    CASE WHEN fitted THEN exp(intercept + slope * ln(pm10)) END AS pm25_estimate
FROM coarse LEFT JOIN models USING (country) WHERE pm25 IS NULL
