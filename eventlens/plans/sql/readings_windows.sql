-- Each timed reading with its epoch-aligned 5 s window.
SELECT ingest_seq, sensor_id,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms
FROM readings WHERE ts_ms IS NOT NULL
