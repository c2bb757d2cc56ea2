WITH curated AS (
    SELECT observed_at::DATE AS event_date, pollutant, count(*) AS curated_rows,
        count(*) FILTER (id IS NULL) AS inserted,
        count(*) FILTER (id NOTNULL AND record_id NOTNULL) AS updated,
        sum(coalesce(loaded.value, stored.value))
            FILTER (isfinite(coalesce(loaded.value, stored.value))) AS value_sum
    FROM curated_readings AS stored
    FULL JOIN ${dedup_measurements} AS loaded USING (station_id, pollutant, observed_at)
    GROUP BY 1, 2
), bronze AS (
    SELECT event_date, pollutant, count(*) AS bronze_rows
    FROM (FROM bronze_readings UNION ALL BY NAME FROM ${clean_measurements})
    GROUP BY ALL
)
SELECT event_date, pollutant, coalesce(bronze_rows, 0) AS bronze_rows,
    coalesce(curated_rows, 0) AS curated_rows, coalesce(inserted, 0) AS inserted,
    coalesce(updated, 0) AS updated, value_sum
FROM bronze FULL JOIN curated USING (event_date, pollutant)
