-- Every reading with the sensor job's temperature conversion.
SELECT sensor_id, ts_ms, ingest_seq, (temperature - 32.0) / (5.0::DOUBLE / 9.0::DOUBLE) AS converted
FROM readings
