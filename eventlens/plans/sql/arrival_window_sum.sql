-- Sum of temperatures per sensor and 3 s window of arrival time.
SELECT sensor_id,
       arrival_ms - (((arrival_ms % 3000) + 3000) % 3000) AS window_start_ms,
       arrival_ms - (((arrival_ms % 3000) + 3000) % 3000) + 3000 AS window_end_ms,
       sum(temperature) AS total
FROM readings GROUP BY 1, 2, 3
