SELECT id, pollutant, unit, value,
    CASE WHEN NOT isfinite(value) THEN 'not_finite' WHEN unit IS NULL THEN 'no_unit'
        WHEN factor IS NULL THEN 'no_factor' ELSE 'converted' END AS status,
    CASE WHEN status = 'converted' THEN value * factor END AS value_ugm3
FROM curated_readings LEFT JOIN unit_factors USING (pollutant, unit)
