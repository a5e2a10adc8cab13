SELECT ingest_seq, any_value(translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS sensor_id,
       max(ts_ms) AS ts_ms, max(temperature) AS temperature, max(arrival_ms) AS arrival_ms, count(*) AS copies,
       CASE WHEN max(ts_ms) IS NULL THEN 'missing_time' WHEN max(temperature) IS NULL THEN 'missing_temperature' END AS problem
FROM readings GROUP BY ingest_seq
