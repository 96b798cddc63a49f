-- The good records of the trip files that are current and unexpired on 15 June 2021.
-- uses: good_trip_records
SELECT files.file_id, file_path, records.* EXCLUDE (file_id, line_no)
FROM (SELECT DISTINCT ON (file_path) * FROM csv_files
      WHERE feed = 'trips' AND uploaded_at <= TIMESTAMP '2021-06-15'
      ORDER BY uploaded_at DESC, file_id DESC) AS files
JOIN good_trip_records AS records ON records.file_id = files.file_id
WHERE uploaded_at > TIMESTAMP '2021-05-16'
