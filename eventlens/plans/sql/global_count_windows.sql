-- Every three consecutive ticks in tick_id order under one key; complete groups only.
WITH n AS (SELECT value, row_number() OVER (ORDER BY tick_id) AS rn FROM counter_ticks)
SELECT CAST((rn - 1) // 3 AS BIGINT) AS window_index, list(value ORDER BY rn) AS tick_values,
       CAST(1000 AS INTEGER) AS sink_value
FROM n GROUP BY (rn - 1) // 3 HAVING count(*) = 3
