-- Reading count, earliest and latest time and window bounds per sensor and 5 s window, as UTC text.
WITH w AS (
  SELECT sensor_id, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS s
  FROM readings WHERE ts_ms IS NOT NULL
)
SELECT sensor_id, count(*) AS n,
       strftime(epoch_ms(min(ts_ms)), '%Y-%m-%d %H:%M:%S.%g') AS first_ts,
       strftime(epoch_ms(max(ts_ms)), '%Y-%m-%d %H:%M:%S.%g') AS last_ts,
       strftime(epoch_ms(s), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(epoch_ms(s + 5000), '%Y-%m-%d %H:%M:%S.%g') AS window_end
FROM w GROUP BY sensor_id, s
