-- The columns of the trips that the zone report needs.
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid AS pickup_key, dolocationid AS dropoff_key
FROM taxi_trips
