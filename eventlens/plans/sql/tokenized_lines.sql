-- One row per white-space token with its 1-based position in the line.
WITH t AS (
  SELECT line_id, list_filter(string_split_regex(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
  FROM text_lines
)
SELECT line_id, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS position, unnest(toks) AS word
FROM t WHERE len(toks) > 0
