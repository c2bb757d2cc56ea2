-- The rows of the enclosing statement's table "raw", normalized, and whether each is valid.
WITH timed AS (
    SELECT * EXCLUDE (timestamp, t),
        CASE WHEN regexp_full_match(t, '\d{4}(-\d\d(-\d\d([T ]([01]\d|2[0-3]):\d\d'
                                       || '(:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?)?)?)?')
             THEN try_cast(t || substr('0000-01-01 00:00:00', length(t) + 1) AS TIMESTAMPTZ)
        END AS observed_at
    FROM (SELECT *, trim(timestamp, ' ') AS t FROM raw)
), tidy AS (
    SELECT * REPLACE (
        nullif(trim(station_id, ' '), '') AS station_id,
        lower(nullif(trim(pollutant, ' '), '')) AS pollutant,
        lower(nullif(trim(unit, ' '), '')) AS unit,
        upper(trim(country, ' ')) AS country,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(city, ' ')], ' ') AS city,
        lower(source) AS source,
        try_cast(value AS DOUBLE) AS value,
        try_cast(lat AS DOUBLE) AS lat,
        try_cast(lon AS DOUBLE) AS lon)
    FROM timed
)
SELECT * REPLACE (coalesce(location_name, city, station_id) AS location_name),
    observed_at::DATE AS event_date,
    station_id NOTNULL AND pollutant NOTNULL AND observed_at NOTNULL
        AND coalesce(value >= 0, false) AS valid
FROM tidy
