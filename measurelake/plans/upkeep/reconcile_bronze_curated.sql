WITH bronze AS (
    SELECT station_id, pollutant, observed_at, list(value) AS sent FROM bronze_readings GROUP BY ALL
)
SELECT station_id, observed_at::DATE AS event_date,
    count(*) FILTER (id IS NULL) AS only_bronze, count(*) FILTER (sent IS NULL) AS only_curated,
    count(*) FILTER (list_contains(sent, value)) AS agreeing,
    count(*) FILTER (NOT list_contains(sent, value)) AS differing,
    coalesce(sum(len(sent)), 0)::BIGINT AS bronze_rows
FROM bronze FULL JOIN curated_readings USING (station_id, pollutant, observed_at)
GROUP BY 1, 2
