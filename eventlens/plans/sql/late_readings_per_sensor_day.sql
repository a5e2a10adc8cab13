-- Readings and late readings per sensor and UTC day.
WITH d AS (
  SELECT ingest_seq, any_value(sensor_id) AS sensor_id, any_value(ts_ms) AS ts_ms
  FROM readings GROUP BY ingest_seq
), w AS (
  SELECT *, greatest(coalesce(max(ts_ms) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 5000 AS watermark_ms
  FROM d
)
SELECT sensor_id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 <= watermark_ms) AS dropped
FROM w WHERE ts_ms IS NOT NULL GROUP BY 1, 2
