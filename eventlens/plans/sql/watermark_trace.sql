-- Watermark in force on each arrival: 10 s behind the highest earlier event time (floored at 0).
WITH d AS (SELECT ingest_seq, any_value(ts_ms) AS ts_ms FROM readings GROUP BY ingest_seq)
SELECT ingest_seq,
       CAST(greatest(coalesce(max(ts_ms) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS BIGINT) AS watermark_ms
FROM d
