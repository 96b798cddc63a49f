-- Every trip once, with the least label of each of its keys.
-- uses: zone_names
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pickup.loc AS pickup_loc, dropoff.loc AS dropoff_loc,
       pickup.loc IS NOT NULL AND dropoff.loc IS NOT NULL AS placed
FROM taxi_trips
LEFT JOIN zone_names AS pickup ON pickup.locationid = pulocationid
LEFT JOIN zone_names AS dropoff ON dropoff.locationid = dolocationid
