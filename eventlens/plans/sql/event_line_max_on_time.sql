-- 3 s largest kept time per key with late lines dropped by a 10 s watermark, with kept and dropped counts.
WITH p AS (
  SELECT line_no, string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), e AS (
  SELECT line_no, t[1] AS key, TRY_CAST(t[2] AS BIGINT) AS ts_ms FROM p
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
), w AS (
  SELECT *, ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS s,
         greatest(coalesce(max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS wm
  FROM e
)
SELECT key, s AS window_start_ms, s + 3000 AS window_end_ms,
       max(ts_ms) FILTER (WHERE s + 3000 > wm) AS max_ts_ms,
       count(*) FILTER (WHERE s + 3000 > wm) AS kept,
       count(*) FILTER (WHERE s + 3000 <= wm) AS dropped
FROM w GROUP BY key, s
