-- Neighbouring words that meet at least ten times, with their lift.
WITH t AS (
  SELECT list_filter(string_split_regex(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM text_lines
), words AS (SELECT word, count(*) AS c, sum(count(*)) OVER () AS n FROM (SELECT unnest(w) AS word FROM t) GROUP BY word),
pairs AS (
  SELECT a, b, count(*) AS count FROM (SELECT unnest(w[:-2]) AS a, unnest(w[2:]) AS b FROM t WHERE len(w) > 1) GROUP BY a, b HAVING count(*) >= 10
)
SELECT a AS first_word, b AS second_word, count, count::DOUBLE * x.n / (x.c::DOUBLE * y.c) AS lift
FROM pairs JOIN words x ON x.word = a JOIN words y ON y.word = b
