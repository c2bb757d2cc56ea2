SELECT *, observed_at::DATE AS event_date, date_trunc('hour', observed_at) AS hour_start
FROM curated_readings WHERE isfinite(value)
