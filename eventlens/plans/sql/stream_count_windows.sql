-- Complete windows of three readings per sensor: indexes 0 to floor(rows / 3) - 1.
WITH c AS (SELECT sensor_id, count(*) // 3 AS k FROM readings GROUP BY sensor_id)
SELECT sensor_id, CAST(unnest(range(k)) AS BIGINT) AS window_index, CAST(1000 AS INTEGER) AS sink_value
FROM c WHERE k > 0
