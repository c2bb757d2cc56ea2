SELECT unnest(['by_pollutant', 'flat']) AS layout, pollutant, event_date, country,
    count(*) AS row_count, count(DISTINCT station_id) AS stations
FROM ${clean_messages}
GROUP BY pollutant, event_date, country
