-- The good records of the current trip files, with the airport fee of those files that have one.
-- uses: good_trip_records
SELECT trips.* EXCLUDE (line_no), fees.number AS airport_fee
FROM good_trip_records AS trips
JOIN archived_files USING (file_id)
LEFT JOIN (SELECT * FROM archived_values WHERE name = 'airport_fee' AND is_first_of_name) AS fees
       ON fees.file_id = trips.file_id AND fees.line_no = trips.line_no
WHERE is_newest_version
