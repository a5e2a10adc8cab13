-- Each reading with the latest counter tick of the minute up to it.
WITH d AS (SELECT DISTINCT ingest_seq, sensor_id, ts_ms FROM readings),
t AS (SELECT ts_ms AS tick_ms, max(tick_id) AS tick_id, arg_max(value, tick_id) AS value FROM counter_ticks GROUP BY ts_ms),
j AS (SELECT d.*, t.*, d.ts_ms - t.tick_ms <= 60000 AS near FROM d ASOF LEFT JOIN t ON d.ts_ms >= t.tick_ms)
SELECT ingest_seq, sensor_id, ts_ms, CASE WHEN near THEN tick_id END AS tick_id, CASE WHEN near THEN value END AS counter_value,
       CASE WHEN near THEN ts_ms - tick_ms END AS tick_age_ms FROM j
