-- Lines that hold a key and a time but are called bad, or read otherwise, by the line job.
WITH p AS (
  SELECT line_no, string_split_regex(line, '[^A-Za-z0-9_]+') AS t,
         string_split_regex(ltrim(line, E',; \t\r\n'), '[,; \t\r\n]+') AS m FROM event_lines
), q AS (
  SELECT line_no, m[1] AS key, CASE WHEN regexp_full_match(m[2], '[0-9]+') THEN TRY_CAST(m[2] AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS read_ts_ms,
         CASE WHEN read_ts_ms IS NOT NULL THEN t[1] END AS read_key FROM p
)
SELECT line_no, key, ts_ms, read_key, read_ts_ms FROM q
WHERE ts_ms IS NOT NULL AND (read_ts_ms IS NULL OR key <> read_key OR ts_ms <> read_ts_ms)
