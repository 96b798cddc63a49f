-- The first 100 rows of the zone report, with the pickup zone's name in both labels.
-- uses: trips_with_zones
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       concat(pickup_borough, '/', pickup_zone_name) AS pickup_loc,
       concat(dropoff_borough, '/', pickup_zone_name) AS dropoff_loc
FROM trips_with_zones JOIN taxi_trips USING (trip_id)
ORDER BY trip_id, pickup_loc, dropoff_loc
LIMIT 100
