SELECT broker_ts::DATE AS delivery, row_number() OVER (ORDER BY broker_ts::DATE) AS turn,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_messages GROUP BY 1
