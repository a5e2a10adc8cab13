WITH words AS (
  SELECT arrival_ms - ((arrival_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms,
         unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word
  FROM text_lines
), counts AS (
  SELECT hour_start_ms, word, count(*) AS count FROM words WHERE word <> '' GROUP BY ALL
), grown AS (
  SELECT c.hour_start_ms, c.word, c.count, coalesce(p.count, 0) AS previous_count
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.hour_start_ms = c.hour_start_ms - 3600000
)
SELECT hour_start_ms, row_number() OVER (PARTITION BY hour_start_ms ORDER BY count - previous_count DESC, word) AS rank,
       word, count, previous_count
FROM grown WHERE count > previous_count QUALIFY rank <= 10
