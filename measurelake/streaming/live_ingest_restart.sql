SELECT station_id, pollutant, observed_at, count(*) AS bronze_rows,
    bool_or(on_time)::BIGINT AS curated_rows, min(delivery) FILTER (on_time) AS curated_delivery
FROM (SELECT *, high IS NULL OR observed_at > high - INTERVAL 180 MINUTE AS on_time
      FROM ${delivered_readings})
GROUP BY ALL
