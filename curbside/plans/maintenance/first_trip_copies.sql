-- The first of each set of trips that are equal in all but their id.
SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id), count(*) AS copies FROM taxi_trips GROUP BY ALL
