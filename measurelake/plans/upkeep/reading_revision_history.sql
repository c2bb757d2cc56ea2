WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY station_id, pollutant, observed_at ORDER BY msg_offset) AS opens
    FROM ${clean_messages}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY station_id, pollutant, observed_at ORDER BY msg_offset) AS version_no
    FROM marked
), versions AS (
    SELECT station_id, pollutant, observed_at, version_no, value, count(*) AS messages,
        arg_min(broker_ts, msg_offset) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (
    PARTITION BY station_id, pollutant, observed_at ORDER BY version_no) AS valid_to
FROM versions
