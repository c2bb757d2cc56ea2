WITH loaded AS MATERIALIZED ${curate_messages}
SELECT loaded.*, id AS prior_id, true AS written
FROM loaded LEFT JOIN curated_readings USING (station_id, pollutant, observed_at)
UNION ALL BY NAME
SELECT * EXCLUDE (id, ingested_at), id AS prior_id, false AS written
FROM curated_readings ANTI JOIN loaded USING (station_id, pollutant, observed_at)
