SELECT event_date, nullif(country, '') AS country, count(*) AS rows_before,
    count(*) FILTER (event_date >= DATE '2025-03-31') AS rows_after
FROM bronze_readings GROUP BY 1, 2
