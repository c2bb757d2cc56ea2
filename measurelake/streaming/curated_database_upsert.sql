SELECT * EXCLUDE (update_id) FROM curated_updates
QUALIFY update_id = max(update_id) OVER (PARTITION BY station_id, pollutant, observed_at)
