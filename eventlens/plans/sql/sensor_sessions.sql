WITH steps AS (
  SELECT sensor_id, ts_ms, coalesce(ts_ms - lag(ts_ms) OVER w > 60000, true) AS starts
  FROM readings WHERE ts_ms IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS session FROM steps
), sessions AS (
  SELECT sensor_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS readings
  FROM numbered GROUP BY sensor_id, session
)
SELECT *, lead(session_start_ms) OVER (PARTITION BY sensor_id ORDER BY session_start_ms) - session_end_ms AS silence_ms FROM sessions
