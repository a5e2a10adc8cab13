-- 5 s sensor averages before and after the readings that landed once the watermark (5 s delay) had closed their window.
WITH r AS (
  SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
         (temperature - 32.0) / (5.0::DOUBLE / 9.0::DOUBLE) AS t,
         greatest(coalesce(max(ts_ms) OVER (ORDER BY ingest_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 5000 AS watermark_ms
  FROM readings WHERE ts_ms IS NOT NULL
)
SELECT sensor_id, window_end_ms, count(*) FILTER (window_end_ms <= watermark_ms) AS late_readings,
       avg(t) FILTER (window_end_ms > watermark_ms) AS first_average, avg(t) AS revised_average
FROM r GROUP BY 1, 2 HAVING late_readings > 0
