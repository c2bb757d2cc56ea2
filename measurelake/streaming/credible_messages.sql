FROM ${clean_messages} WHERE isfinite(value) AND observed_at <= broker_ts + INTERVAL 24 HOUR
