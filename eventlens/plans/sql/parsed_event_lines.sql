-- Each socket line parsed into key and time; bad lines flagged.
WITH p AS (
  SELECT line_no, string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), q AS (
  SELECT line_no, t[1] AS k, CASE WHEN len(t) >= 2 THEN t[2] END AS t2 FROM p
), r AS (
  SELECT *, CASE WHEN t2 IS NULL OR t2 = '' THEN 'missing_time'
                 WHEN NOT regexp_full_match(t2, '[0-9]+') OR TRY_CAST(t2 AS BIGINT) IS NULL THEN 'bad_time'
            END AS reason
  FROM q
)
SELECT line_no, CASE WHEN reason IS NULL THEN k END AS key,
       CASE WHEN reason IS NULL THEN TRY_CAST(t2 AS BIGINT) END AS ts_ms,
       reason IS NOT NULL AS bad
FROM r
