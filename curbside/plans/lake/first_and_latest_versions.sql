-- The good records of the first and of the latest version of every trip file.
-- uses: good_trip_records
SELECT file_path, read_as, version_no::INTEGER AS version_no,
       tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
FROM good_trip_records
JOIN (SELECT *, 'named' AS read_as FROM archived_files WHERE version_no = 1
      UNION ALL SELECT *, 'latest' FROM archived_files WHERE is_newest_version) USING (file_id)
