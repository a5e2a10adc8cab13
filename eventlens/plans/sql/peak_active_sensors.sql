-- Per hour, the most sensors in a session at one millisecond, and when that was first reached.
WITH r AS (
  SELECT DISTINCT translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s, ts_ms AS t
  FROM readings WHERE ts_ms IS NOT NULL
), starts AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY s ORDER BY t) > 60000, true)::INT AS new FROM r
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY s ORDER BY t) AS k FROM starts
), sessions AS (
  SELECT min(t) AS a, max(t) AS b FROM numbered GROUP BY s, k
), hours AS (
  SELECT *, unnest(generate_series(a - (((a % 3600000) + 3600000) % 3600000), b, 3600000)) AS h FROM sessions
), steps AS (
  SELECT h, greatest(a, h) AS t, 1 AS d FROM hours
  UNION ALL
  SELECT h, b + 1, -1 FROM hours WHERE b + 1 < h + 3600000
), sums AS (
  SELECT h, t, sum(sum(d)) OVER (PARTITION BY h ORDER BY t) AS n FROM steps GROUP BY h, t
)
SELECT h AS hour_start_ms, max(n)::BIGINT AS peak_sensors, arg_max(t, (n, -t)) AS peak_ms FROM sums GROUP BY h
