WITH numbered AS (
    SELECT msg_offset,
        (row_number() OVER (ORDER BY msg_offset) - 1) // ((count(*) OVER () + 5) // 6) AS batch_no
    FROM topic_messages
)
SELECT batch_no, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(station_id) AS bronze_rows
FROM numbered LEFT JOIN ${clean_messages} USING (msg_offset)
GROUP BY batch_no
