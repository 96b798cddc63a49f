-- The trips whose two ends share their borough and their licence area.
-- uses: trips_with_zones
SELECT * FROM trips_with_zones
WHERE pickup_borough = dropoff_borough AND pickup_service_zone = dropoff_service_zone
