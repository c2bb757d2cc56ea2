SELECT delivery, source, count(*) AS messages,
    count(*) FILTER (station_id NOTNULL AND pollutant NOTNULL AND observed_at NOTNULL
                     AND value NOTNULL) AS complete_rows,
    count(*) FILTER (valid) AS clean_rows, count(*) FILTER (msg_offset = winner) AS first_arrivals
FROM (
    SELECT *, min(msg_offset) FILTER (valid) OVER (PARTITION BY station_id, pollutant, observed_at)
        AS winner
    FROM ${normalized_messages}
)
GROUP BY ALL
