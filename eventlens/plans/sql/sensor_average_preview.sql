-- The first 20 sensor averages by window end, then sensor.
SELECT sensor_id,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       avg((temperature - 32.0) / (5.0::DOUBLE / 9.0::DOUBLE)) AS avg_temperature
FROM readings
WHERE ts_ms IS NOT NULL
GROUP BY 1, 2
ORDER BY window_end_ms, sensor_id
LIMIT 20
