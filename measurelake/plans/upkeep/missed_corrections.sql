SELECT id, station_id, pollutant, observed_at, curated.value AS curated_value,
    last(bronze.value ORDER BY bronze.ingested_at, bronze.value) AS newest_value,
    max(bronze.ingested_at) AS corrected_at
FROM curated_readings AS curated
JOIN bronze_readings AS bronze USING (station_id, pollutant, observed_at)
WHERE bronze.ingested_at > curated.ingested_at
GROUP BY 1, 2, 3, 4, 5
HAVING newest_value <> curated_value
