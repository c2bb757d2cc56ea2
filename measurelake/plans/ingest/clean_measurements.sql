WITH raw AS (FROM raw_measurements)
SELECT * EXCLUDE (valid) FROM ${normalized_raw} WHERE valid
