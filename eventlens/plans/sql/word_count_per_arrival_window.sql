-- Word occurrences per 5 s window of arrival time.
WITH w AS (
  SELECT arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) AS s,
         unnest(list_filter(string_split_regex(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS word
  FROM text_lines
)
SELECT word, s AS window_start_ms, s + 5000 AS window_end_ms, count(*) AS count FROM w GROUP BY word, s
