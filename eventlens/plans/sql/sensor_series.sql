-- 5 s sensor averages as an even series; gaps of at most ten minutes filled on a straight line.
WITH a AS (
  SELECT sensor_id, ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS t, avg((temperature - 32.0) / (5.0::DOUBLE / 9.0::DOUBLE)) AS v
  FROM readings WHERE ts_ms IS NOT NULL GROUP BY 1, 2 HAVING v IS NOT NULL
), b AS (
  SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM a WINDOW w AS (PARTITION BY sensor_id ORDER BY t)
), gaps AS (
  SELECT *, unnest(generate_series(t + 5000, t2 - 5000, 5000)) AS t1 FROM b WHERE t2 - t <= 600000
)
SELECT sensor_id, t AS window_end_ms, v AS avg_temperature, false AS filled FROM a
UNION ALL
SELECT sensor_id, t1, v + (v2 - v) * (t1 - t) / (t2 - t), true FROM gaps
