WITH newest AS MATERIALIZED (
    SELECT * EXCLUDE (msg_offset, broker_ts, delivery, event_date)
    FROM ${clean_messages}
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY station_id, pollutant, observed_at)
)
SELECT newest.*, id AS prior_id, true AS written
FROM newest LEFT JOIN curated_readings USING (station_id, pollutant, observed_at)
UNION ALL BY NAME
SELECT * EXCLUDE (id, ingested_at), id AS prior_id, false AS written
FROM curated_readings ANTI JOIN newest USING (station_id, pollutant, observed_at)
