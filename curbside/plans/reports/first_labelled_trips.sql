-- The first 100 rows of the zone report.
-- uses: labelled_trips
SELECT * FROM labelled_trips ORDER BY trip_id, pickup_loc, dropoff_loc LIMIT 100
