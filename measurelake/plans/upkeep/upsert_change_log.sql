WITH writes AS (FROM curated_updates UNION ALL BY NAME FROM curated_readings),
chained AS (
    SELECT *, lag(writes) OVER (
        PARTITION BY station_id, pollutant, observed_at ORDER BY update_id NULLS FIRST) AS prior
    FROM writes
), compared AS (
    SELECT *, CASE WHEN prior NOTNULL THEN concat_ws(',',
        CASE WHEN value IS DISTINCT FROM prior.value THEN 'value' END,
        CASE WHEN unit IS DISTINCT FROM prior.unit THEN 'unit' END,
        CASE WHEN country IS DISTINCT FROM prior.country THEN 'country' END,
        CASE WHEN city IS DISTINCT FROM prior.city THEN 'city' END,
        CASE WHEN location_name IS DISTINCT FROM prior.location_name THEN 'location_name' END,
        CASE WHEN lat IS DISTINCT FROM prior.lat THEN 'lat' END,
        CASE WHEN lon IS DISTINCT FROM prior.lon THEN 'lon' END,
        CASE WHEN source IS DISTINCT FROM prior.source THEN 'source' END,
        CASE WHEN ingested_at IS DISTINCT FROM prior.ingested_at THEN 'ingested_at' END)
    END AS changed_columns
    FROM chained
)
SELECT update_id, station_id, pollutant, observed_at,
    CASE WHEN prior IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'no_change'
        ELSE 'update' END AS change_kind,
    changed_columns, prior.value AS old_value, value AS new_value
FROM compared WHERE update_id NOTNULL
