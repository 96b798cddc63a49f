-- The trips table, and the good records of all trip files.
-- uses: good_trip_records
SELECT * FROM taxi_trips
UNION ALL
SELECT NULL, * EXCLUDE (file_id, line_no)
FROM good_trip_records
