WITH finite AS ${finite_readings}
SELECT station_id, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
    count(*) AS paired_readings,
    CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
        THEN corr(a.value, b.value) END AS correlation
FROM finite AS a JOIN finite AS b USING (station_id, observed_at)
WHERE a.pollutant < b.pollutant
GROUP BY ALL HAVING count(*) >= 24
