-- Line count and earliest, latest, start and end times per key and 3 s window, as UTC text.
WITH p AS (
  SELECT string_split_regex(line, '[^A-Za-z0-9_]+') AS t FROM event_lines
), e AS (
  SELECT t[1] AS key, TRY_CAST(t[2] AS BIGINT) AS ts_ms FROM p
  WHERE len(t) >= 2 AND regexp_full_match(t[2], '[0-9]+') AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
), w AS (SELECT key, ts_ms, ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS s FROM e)
SELECT key, count(*) AS n,
       strftime(epoch_ms(min(ts_ms)), '%Y-%m-%d %H:%M:%S.%g') AS first_ts,
       strftime(epoch_ms(max(ts_ms)), '%Y-%m-%d %H:%M:%S.%g') AS last_ts,
       strftime(epoch_ms(s), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(epoch_ms(s + 3000), '%Y-%m-%d %H:%M:%S.%g') AS window_end
FROM w GROUP BY key, s
