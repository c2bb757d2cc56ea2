SELECT station_id, pollutant, observed_at, value, ingested_at
FROM bronze_readings ANTI JOIN curated_readings USING (station_id, pollutant, observed_at)
QUALIFY row_number() OVER (
    PARTITION BY station_id, pollutant, observed_at ORDER BY ingested_at, value) = 1
