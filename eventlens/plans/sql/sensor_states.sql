-- Each sensor's latest time, and its newest temperature with the time it was measured.
SELECT translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id, max(ts_ms) AS last_ts_ms,
       arg_max(temperature, (ts_ms, ingest_seq)) FILTER (temperature IS NOT NULL) AS temperature,
       max(ts_ms) FILTER (temperature IS NOT NULL) AS measured_ms
FROM readings WHERE ts_ms IS NOT NULL GROUP BY 1
