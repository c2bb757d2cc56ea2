WITH merged AS (
    FROM (FROM curated_updates UNION ALL BY NAME FROM curated_readings)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, pollutant, observed_at ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT station_id, pollutant, observed_at::DATE AS event_date, count(*) AS readings,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    max(value) FILTER (isfinite(value)) AS max_value, count(update_id) > 0 AS refreshed
FROM merged GROUP BY ALL
