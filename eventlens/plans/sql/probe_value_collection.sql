-- Probe values as an ordered list: 1-based position in probe_id order.
SELECT row_number() OVER (ORDER BY probe_id) AS seq, value FROM probe_values
