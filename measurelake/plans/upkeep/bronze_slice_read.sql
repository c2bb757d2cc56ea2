SELECT * FROM bronze_readings
WHERE event_date BETWEEN DATE '2025-03-31' AND DATE '2025-04-01' AND country IN ('NL', 'PL')
