WITH processed AS MATERIALIZED ${clean_messages}
SELECT delivery,
    max(max(observed_at)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 120 MINUTE AS watermark,
    messages, messages - count(msg_offset) AS rejected_rows, count(*) FILTER (late) AS late_rows,
    count(*) FILTER (NOT late AND NOT written) AS repeat_rows,
    count(*) FILTER (written) AS written_rows
FROM ${deliveries} LEFT JOIN ${outcomes_of_processed} USING (delivery)
GROUP BY delivery, messages
