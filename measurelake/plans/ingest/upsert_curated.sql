WITH last_updates AS ${curated_database_upsert}
SELECT id, last_updates.*
FROM last_updates LEFT JOIN curated_readings USING (station_id, pollutant, observed_at)
UNION ALL
FROM curated_readings ANTI JOIN last_updates USING (station_id, pollutant, observed_at)
