SELECT station_id, pollutant, observed_at AS gap_start, lead(observed_at) OVER series AS gap_end,
    date_diff('hour', hour_start, lead(hour_start) OVER series) - 1 AS missing_hours
FROM ${finite_readings}
WINDOW series AS (PARTITION BY station_id, pollutant ORDER BY observed_at)
QUALIFY gap_end > gap_start + INTERVAL 60 MINUTE
