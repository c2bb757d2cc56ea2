WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(broker_ts)), max(broker_ts), INTERVAL 1 HOUR))
        AS hour_start
    FROM topic_messages
), hours AS (
    SELECT hour_start, count(msg_offset) AS messages,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
        count(DISTINCT msg_key) AS senders
    FROM calendar LEFT JOIN topic_messages ON date_trunc('hour', broker_ts) = hour_start
    GROUP BY hour_start
)
SELECT *,
    median(messages) OVER (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
        AS usual_messages,
    CASE WHEN messages = 0 THEN 'silent' WHEN messages < usual_messages / 2 THEN 'low'
        WHEN messages > usual_messages * 1.5 THEN 'burst' ELSE 'normal' END AS status
FROM hours
