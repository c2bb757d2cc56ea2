SELECT *, count(*) OVER same_key AS copies
FROM ${clean_measurements}
WINDOW same_key AS (PARTITION BY station_id, pollutant, observed_at)
QUALIFY record_id = min(record_id) OVER same_key
