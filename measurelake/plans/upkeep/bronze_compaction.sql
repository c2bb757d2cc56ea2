SELECT event_date, nullif(country, '') AS country, count(*) AS row_count,
    count(DISTINCT (station_id, pollutant, observed_at)) AS distinct_keys,
    sum(value) FILTER (isfinite(value)) AS value_sum
FROM bronze_readings GROUP BY 1, 2
