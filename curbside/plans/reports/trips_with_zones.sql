-- Every trip with all lookup columns of both its ends.
SELECT trip_id, pulocationid, dolocationid,
       pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone_name,
       pickup.service_zone AS pickup_service_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone_name,
       dropoff.service_zone AS dropoff_service_zone
FROM taxi_trips
JOIN taxi_zones AS pickup ON pickup.locationid = pulocationid
JOIN taxi_zones AS dropoff ON dropoff.locationid = dolocationid
