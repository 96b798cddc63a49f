-- Every trip with the label of each lookup row of its pickup key.
SELECT trip_id, concat(borough, '/', zone_name) AS pickup_loc
FROM taxi_trips JOIN taxi_zones ON locationid = pulocationid
