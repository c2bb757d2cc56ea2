SELECT station_id, pollutant, observed_at, last(value ORDER BY ingested_at, value) AS value,
    max(ingested_at) AS ingested_at, count(*) AS copies, count(DISTINCT value) > 1 AS corrected
FROM bronze_readings GROUP BY 1, 2, 3
