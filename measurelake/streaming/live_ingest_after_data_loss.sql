WITH kept AS (FROM ${deliveries} WHERE turn <> 2),
processed AS MATERIALIZED (FROM ${clean_messages} SEMI JOIN kept USING (delivery))
SELECT delivery, messages, first_offset, last_offset,
    count(msg_offset) AS bronze_rows, count(*) FILTER (written) AS curated_rows
FROM kept LEFT JOIN ${outcomes_of_processed} USING (delivery)
GROUP BY ALL
