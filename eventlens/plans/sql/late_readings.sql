-- Whether each reading's 5 s window was closed by the watermark (5 s delay) when it arrived.
WITH d AS (
  SELECT ingest_seq, any_value(sensor_id) AS sensor_id, any_value(ts_ms) AS ts_ms
  FROM readings GROUP BY ingest_seq
), w AS (
  SELECT *, CAST(greatest(coalesce(max(ts_ms) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 5000 AS BIGINT) AS watermark_ms
  FROM d
)
SELECT ingest_seq, sensor_id, ts_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       watermark_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 <= watermark_ms AS dropped
FROM w WHERE ts_ms IS NOT NULL
