-- Readings more than 10 degrees from the median of five neighbouring readings of their sensor.
WITH d AS (
  SELECT DISTINCT ingest_seq, sensor_id, ts_ms, temperature FROM readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL
), n AS (
  SELECT *, count(*) OVER w AS n, median(temperature) OVER w AS median_temperature
  FROM d WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, ingest_seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT ingest_seq, sensor_id, ts_ms, temperature, median_temperature FROM n
WHERE n = 5 AND (temperature - median_temperature > 10 OR temperature - median_temperature < -10)
