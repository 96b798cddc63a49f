-- The trips table, unchanged.
SELECT * FROM taxi_trips
