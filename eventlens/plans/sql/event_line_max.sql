-- Largest time per key and 3 s window over all parsed socket lines.
WITH p AS (
  SELECT string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), e AS (
  SELECT t[1] AS key, TRY_CAST(t[2] AS BIGINT) AS ts_ms FROM p
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
)
SELECT key, ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS window_start_ms,
       ts_ms - (((ts_ms % 3000) + 3000) % 3000) + 3000 AS window_end_ms,
       max(ts_ms) AS max_ts_ms
FROM e GROUP BY 1, 2, 3
