-- The shortest watermark delay that keeps each wanted share of all readings.
WITH d AS (
  SELECT DISTINCT ingest_seq, ts_ms FROM readings WHERE ts_ms IS NOT NULL
), w AS (
  SELECT greatest(0, greatest(0, coalesce(max(ts_ms) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
                  - (ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000) + 1) AS delay FROM d
), counts AS (
  SELECT delay, sum(count(*)) OVER (ORDER BY delay) AS kept, sum(count(*)) OVER () AS n FROM w GROUP BY delay
)
SELECT share AS keep_per_10000, min(delay) AS delay_ms, min(kept)::BIGINT AS kept, (max(n) - min(kept))::BIGINT AS dropped
FROM counts, (SELECT unnest([9000, 9900, 9990, 9999, 10000]) AS share) WHERE kept * 10000 >= share * n GROUP BY share
