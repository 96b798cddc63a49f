-- Every distinct trip, without its id.
SELECT DISTINCT * EXCLUDE (trip_id) FROM taxi_trips
