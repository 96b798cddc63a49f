-- The trips whose two ends lie in the same borough.
-- uses: trips_with_zones
SELECT trip_id, pickup_borough AS borough,
       pickup_zone_name AS pickup_zone, dropoff_zone_name AS dropoff_zone
FROM trips_with_zones
WHERE pickup_borough = dropoff_borough
