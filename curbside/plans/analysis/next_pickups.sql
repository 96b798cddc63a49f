-- Every drop-off with the first pickup in its zone from then on.
SELECT trip_id, dolocationid, next_trip_id,
       (epoch_us(picked_up_at) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS wait_seconds
FROM (SELECT * FROM taxi_trips
      WHERE dolocationid IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
ASOF LEFT JOIN (SELECT pulocationid AS zone, tpep_pickup_datetime AS picked_up_at,
                       min(trip_id) AS next_trip_id
                FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
  ON dolocationid = zone AND tpep_dropoff_datetime <= picked_up_at
