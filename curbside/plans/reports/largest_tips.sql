-- The best-tipped trip of each pickup key and day.
-- uses: zone_names
SELECT pulocationid, tpep_pickup_datetime::DATE AS trip_day, trip_id, tip_amount, loc AS dropoff_loc
FROM taxi_trips LEFT JOIN zone_names ON locationid = dolocationid
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND tip_amount > 0
QUALIFY row_number() OVER (PARTITION BY pulocationid, trip_day ORDER BY tip_amount DESC, trip_id) = 1
