-- Every good trip record with its file.
-- uses: good_trip_records
SELECT * EXCLUDE (line_no) FROM good_trip_records
