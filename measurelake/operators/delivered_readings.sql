-- Clean messages with "high", the newest observation of all earlier deliveries,
-- and whether they are late under the default watermark.
WITH clean AS MATERIALIZED ${clean_messages},
highs AS (
    SELECT delivery, max(max(observed_at)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM clean GROUP BY delivery
)
SELECT *, coalesce(observed_at <= high - INTERVAL 120 MINUTE, false) AS late
FROM clean JOIN highs USING (delivery)
