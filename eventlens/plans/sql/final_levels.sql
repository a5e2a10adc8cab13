-- Final level and step count per sensor.
SELECT sensor_id, count(*) AS steps, 65.0 + coalesce(sum(step), 0) AS final_level
FROM drift_steps GROUP BY sensor_id
