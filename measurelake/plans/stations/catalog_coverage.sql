SELECT station_id, bool_or(listing.station_id NOTNULL) AS listed, count(id) AS readings,
    count(DISTINCT pollutant) AS pollutants, max(ingested_at) AS last_ingested_at,
    CASE WHEN count(id) = 0 THEN 'never_reported'
        WHEN max(ingested_at) < max(max(ingested_at)) OVER () - INTERVAL 24 HOUR THEN 'quiet'
        ELSE 'active' END AS status
FROM station_catalog AS listing FULL JOIN curated_readings USING (station_id)
GROUP BY 1
