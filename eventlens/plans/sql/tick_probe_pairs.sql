-- Same-parity tick and probe pairs within one minute either way, with the pair sum.
SELECT t.tick_id, p.probe_id, t.value + p.value AS value_sum
FROM counter_ticks t JOIN probe_values p
  ON (t.value % 2 = 0) = (p.value % 2 = 0)
 AND p.ts_ms BETWEEN t.ts_ms - 60000 AND t.ts_ms + 60000
WHERE p.value IS NOT NULL AND p.ts_ms IS NOT NULL
