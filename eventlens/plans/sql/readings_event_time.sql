-- Every reading with its event time as a UTC timestamp.
SELECT ingest_seq, sensor_id, epoch_ms(ts_ms) AS event_time FROM readings
