WITH raw AS (FROM raw_measurements)
SELECT record_id, station_id, pollutant, value, unit, country, city, location_name, lat, lon,
    observed_at, source, event_date,
    CASE WHEN station_id IS NULL THEN 'no_station' WHEN pollutant IS NULL THEN 'no_pollutant'
        WHEN observed_at IS NULL THEN 'bad_time' WHEN value IS NULL THEN 'no_value'
        WHEN NOT valid THEN 'negative_value' END AS rejected_for
FROM ${normalized_raw}
