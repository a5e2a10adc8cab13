-- One text line per counter value, in plain decimal.
SELECT CAST(value AS VARCHAR) AS line FROM counter_ticks
