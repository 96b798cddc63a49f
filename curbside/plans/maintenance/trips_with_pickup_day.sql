-- Every trip with the day of its pickup.
SELECT *, tpep_pickup_datetime::DATE AS pickup_day FROM taxi_trips
