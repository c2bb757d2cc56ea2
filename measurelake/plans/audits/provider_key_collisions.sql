WITH sent AS (
    SELECT station_id, pollutant, observed_at, value, trim(source, ' ') AS provider
    FROM bronze_readings WHERE provider <> ''
), shared AS (
    SELECT station_id, pollutant, observed_at, a.provider AS source_a, b.provider AS source_b,
        bool_or(a.value = b.value) AS agree
    FROM sent AS a JOIN sent AS b USING (station_id, pollutant, observed_at)
    WHERE a.provider < b.provider GROUP BY ALL
)
SELECT station_id, source_a, source_b, count(*) AS shared_keys,
    count(*) FILTER (NOT agree) AS conflicting_keys,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM shared GROUP BY ALL
