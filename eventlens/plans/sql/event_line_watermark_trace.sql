-- Watermark in force on each parsed line: 10 s behind the highest earlier time (floored at 0).
WITH p AS (
  SELECT line_no, string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), e AS (
  SELECT line_no, t[1] AS key, TRY_CAST(t[2] AS BIGINT) AS ts_ms FROM p
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
)
SELECT line_no, key, ts_ms,
       CAST(greatest(coalesce(max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS BIGINT) AS watermark_ms
FROM e
