-- Each pair of key and time in the socket lines once, with the first line that carries it.
WITH p AS (
  SELECT line_no, received_ms, string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), e AS (
  SELECT t[1] AS key, TRY_CAST(t[2] AS BIGINT) AS ts_ms, line_no, received_ms
  FROM p WHERE len(t) >= 2 AND regexp_full_match(t[2], '[0-9]+')
)
SELECT key, ts_ms, min(line_no) AS first_line_no, arg_min(received_ms, line_no) AS first_received_ms
FROM e WHERE ts_ms IS NOT NULL GROUP BY 1, 2
