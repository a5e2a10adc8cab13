-- Every three consecutive readings of a sensor in landing order; complete groups only.
WITH n AS (
  SELECT sensor_id, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ingest_seq) AS rn
  FROM readings
)
SELECT sensor_id, CAST((rn - 1) // 3 AS BIGINT) AS window_index,
       list(temperature ORDER BY rn) AS temperatures, CAST(1000 AS INTEGER) AS sink_value
FROM n GROUP BY sensor_id, (rn - 1) // 3 HAVING count(*) = 3
