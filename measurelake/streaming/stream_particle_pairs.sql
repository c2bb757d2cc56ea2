WITH usable AS MATERIALIZED (FROM ${clean_messages} WHERE isfinite(value) AND unit = 'ug/m3')
SELECT fine.msg_offset AS pm25_offset, coarse.msg_offset AS pm10_offset, station_id, observed_at,
    fine.value AS pm25, coarse.value AS pm10, fine.value > coarse.value AS implausible
FROM usable AS fine JOIN usable AS coarse USING (station_id, observed_at)
WHERE fine.pollutant = 'pm25' AND coarse.pollutant = 'pm10'
    AND abs(epoch_us(fine.broker_ts) - epoch_us(coarse.broker_ts)) <= 7200000000
