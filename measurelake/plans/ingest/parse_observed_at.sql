WITH raw AS (FROM raw_measurements)
SELECT record_id, observed_at, event_date FROM ${normalized_raw}
