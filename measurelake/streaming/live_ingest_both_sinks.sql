WITH sent AS (
    SELECT station_id, pollutant, observed_at, count(*) AS copies, bool_or(NOT late) AS written,
        arg_min(value, (delivery, msg_offset)) FILTER (NOT late) AS first_value
    FROM ${delivered_readings} GROUP BY ALL
)
SELECT station_id, pollutant, observed_at, coalesce(copies, 0) AS bronze_rows,
    CASE WHEN written AND id IS NULL THEN 'inserted' WHEN written THEN 'updated'
        WHEN id IS NULL THEN 'absent' ELSE 'untouched' END AS curated_state,
    coalesce(first_value, value) AS curated_value
FROM sent FULL JOIN curated_readings USING (station_id, pollutant, observed_at)
