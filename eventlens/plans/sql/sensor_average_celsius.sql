-- Mean Celsius temperature per sensor and 5 s event-time window.
SELECT sensor_id,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       avg((temperature - 32.0) * 5.0 / 9.0) AS avg_celsius
FROM readings
WHERE ts_ms IS NOT NULL
GROUP BY 1, 2
