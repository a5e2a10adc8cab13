-- The sequence 1..n every 500 ms from the first tick time, n the number of ticks.
SELECT v AS value, (SELECT min(ts_ms) FROM counter_ticks) + (v - 1) * 500 AS ts_ms
FROM (SELECT unnest(generate_series(1, (SELECT count(*) FROM counter_ticks))) AS v)
