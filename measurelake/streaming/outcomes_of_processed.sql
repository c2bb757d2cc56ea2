-- For the enclosing statement's clean messages "processed": which of them curated gets.
WITH highs AS (
    SELECT delivery, max(max(observed_at)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM processed GROUP BY delivery
)
SELECT *, coalesce(observed_at <= high - INTERVAL 120 MINUTE, false) AS late,
    NOT late AND row_number() OVER (
        PARTITION BY station_id, pollutant, observed_at ORDER BY delivery) = 1 AS written
FROM processed JOIN highs USING (delivery)
