-- Mean temperature of each complete window of three readings per sensor in landing order.
WITH n AS (
  SELECT sensor_id, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ingest_seq) AS rn
  FROM readings
)
SELECT sensor_id, CAST((rn - 1) // 3 AS BIGINT) AS window_index, avg(temperature) AS mean_temperature
FROM n GROUP BY sensor_id, (rn - 1) // 3 HAVING count(*) = 3
