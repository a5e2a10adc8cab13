-- Level per step: 65.0 plus the sensor's non-null steps so far in step_seq order.
SELECT sensor_id, step_seq,
       65.0 + coalesce(sum(step) OVER (PARTITION BY sensor_id ORDER BY step_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS level
FROM drift_steps
