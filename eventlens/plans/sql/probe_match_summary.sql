-- Per usable probe: same-parity ticks within one minute either way, their pair-sum total and first and last tick ids.
WITH p AS (SELECT * FROM probe_values WHERE value IS NOT NULL AND ts_ms IS NOT NULL),
m AS (
  SELECT p.probe_id, t.tick_id, t.value + p.value AS value_sum
  FROM p JOIN counter_ticks t
    ON (t.value % 2 = 0) = (p.value % 2 = 0)
   AND p.ts_ms BETWEEN t.ts_ms - 60000 AND t.ts_ms + 60000
)
SELECT p.probe_id, count(m.tick_id) AS matches, CAST(sum(m.value_sum) AS BIGINT) AS pair_sum,
       min(m.tick_id) AS first_tick_id, max(m.tick_id) AS last_tick_id
FROM p LEFT JOIN m ON p.probe_id = m.probe_id GROUP BY p.probe_id
