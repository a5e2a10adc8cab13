-- Occurrences of every white-space token over all lines.
SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(string_split_regex(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS word
  FROM text_lines
) GROUP BY word
