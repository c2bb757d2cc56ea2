SELECT count(*) AS row_count, count(DISTINCT station_id) AS stations,
    max(observed_at) AS newest_observed_at, max(ingested_at) AS newest_ingested_at
FROM curated_readings
