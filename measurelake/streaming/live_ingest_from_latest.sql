WITH processed AS MATERIALIZED (
    FROM ${clean_messages} JOIN ${deliveries} USING (delivery) WHERE turn > 1
)
SELECT event_date, pollutant, count(*) AS bronze_rows, count(*) FILTER (written) AS curated_rows
FROM ${outcomes_of_processed} GROUP BY ALL
