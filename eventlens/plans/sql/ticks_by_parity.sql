-- Each tick keyed by whether its value is even.
SELECT tick_id, value, value % 2 = 0 AS is_even FROM counter_ticks
