WITH marked AS (
    SELECT station_id, broker_ts, coalesce(broker_ts - INTERVAL 150 MINUTE
        > lag(broker_ts) OVER (PARTITION BY station_id ORDER BY broker_ts), true) AS opens
    FROM ${clean_messages}
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY broker_ts) AS session_no
    FROM marked
)
SELECT station_id, min(broker_ts) AS session_start, max(broker_ts) AS session_end,
    count(*) AS messages
FROM numbered GROUP BY station_id, session_no
