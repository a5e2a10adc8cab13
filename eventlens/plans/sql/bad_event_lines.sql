-- Socket lines that do not parse, with the reason.
WITH p AS (
  SELECT line_no, line, string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), q AS (
  SELECT line_no, line, CASE WHEN len(t) >= 2 THEN t[2] END AS t2 FROM p
)
SELECT line_no, line,
       CASE WHEN t2 IS NULL OR t2 = '' THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM q
WHERE t2 IS NULL OR t2 = '' OR NOT regexp_full_match(t2, '[0-9]+') OR TRY_CAST(t2 AS BIGINT) IS NULL
