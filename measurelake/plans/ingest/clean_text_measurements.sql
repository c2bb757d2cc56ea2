WITH raw AS (FROM text_measurements)
SELECT * EXCLUDE (valid) FROM ${normalized_raw} WHERE valid
