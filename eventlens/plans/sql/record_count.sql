-- Number of readings.
SELECT count(*) AS n FROM readings
