SELECT msg_offset, station_id, pollutant, observed_at, broker_ts,
    (epoch_us(observed_at) - epoch_us(broker_ts)) // 1000000 AS lead_seconds,
    max(observed_at) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS previous_high,
    coalesce(previous_high < observed_at, true) AS raises_high
FROM ${clean_messages}
QUALIFY observed_at > broker_ts
