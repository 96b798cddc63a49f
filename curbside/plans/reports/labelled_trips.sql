-- Every combination of a trip and a lookup row for each of its ends.
WITH zones AS (SELECT locationid, concat(borough, '/', zone_name) AS loc FROM taxi_zones)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pickup.loc AS pickup_loc, dropoff.loc AS dropoff_loc
FROM taxi_trips
JOIN zones AS pickup ON pickup.locationid = pulocationid
JOIN zones AS dropoff ON dropoff.locationid = dolocationid
