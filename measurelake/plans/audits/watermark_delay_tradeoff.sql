WITH readings AS MATERIALIZED ${delivered_readings},
delays AS (SELECT unnest([1, 60, 120, 180, 720, 1440]) AS delay_minutes),
fates AS (
    SELECT delay_minutes, count(*) AS copies,
        count(*) FILTER (observed_at <= high - to_minutes(delay_minutes)) AS late_copies
    FROM readings, delays GROUP BY delay_minutes, station_id, pollutant, observed_at
), earlier AS (
    SELECT turn, station_id, pollutant, observed_at, max(observed_at) OVER (PARTITION BY turn) AS high
    FROM ${deliveries} AS present JOIN readings ON readings.delivery < present.delivery
), carried AS (
    SELECT delay_minutes, turn, count(DISTINCT (station_id, pollutant, observed_at)) AS held
    FROM earlier JOIN delays ON observed_at > high - to_minutes(delay_minutes) GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(late_copies), 0)::BIGINT AS late_rows,
    count(*) FILTER (late_copies < copies) AS kept_keys,
    count(*) FILTER (late_copies = copies) AS lost_keys,
    (SELECT coalesce(max(held), 0) FROM carried WHERE carried.delay_minutes = delays.delay_minutes)
        AS peak_carried_keys
FROM delays LEFT JOIN fates USING (delay_minutes)
GROUP BY delays.delay_minutes
