WITH texts AS (
    FROM (SELECT lower(trim(source, ' ')) AS provider, * FROM raw_measurements)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        station_id, pollutant, unit, country, city, location_name, "timestamp", source))
), numbers AS (
    FROM (SELECT lower(trim(source, ' ')) AS provider, * FROM raw_measurements)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (value, lat, lon))
)
SELECT provider, field_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values, count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_rows,
    max(length(cell)) AS max_length, NULL::BIGINT AS non_finite_rows
FROM texts GROUP BY provider, field_name
UNION ALL
SELECT provider, field_name, count(*), count(*) - count(cell), count(DISTINCT cell),
    NULL, NULL, NULL, count(*) FILTER (NOT isfinite(cell))
FROM numbers GROUP BY provider, field_name
