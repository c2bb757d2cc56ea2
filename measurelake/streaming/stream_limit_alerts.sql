WITH accepted AS (
    SELECT msg_offset, station_id, pollutant, observed_at, value, hourly_limit,
        CASE WHEN value > hourly_limit THEN 'raised' ELSE 'cleared' END AS alert
    FROM ${credible_messages} JOIN pollutant_limits USING (pollutant, unit)
    WHERE hourly_limit NOTNULL
    QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY station_id, pollutant ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
FROM accepted
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY station_id, pollutant ORDER BY msg_offset)
