-- Parsed lines and lines dropped by the 10 s watermark (3 s windows) per key and UTC hour.
WITH p AS (
  SELECT line_no, string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), e AS (
  SELECT line_no, t[1] AS key, TRY_CAST(t[2] AS BIGINT) AS ts_ms FROM p
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
), w AS (
  SELECT *, greatest(coalesce(max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS wm
  FROM e
)
SELECT key, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS lines,
       count(*) FILTER (WHERE ts_ms - (((ts_ms % 3000) + 3000) % 3000) + 3000 <= wm) AS dropped
FROM w GROUP BY 1, 2
