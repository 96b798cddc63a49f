-- The trips table, and the records of each file that has no unknown column and no bad record.
-- uses: good_trip_records
SELECT * FROM taxi_trips
UNION ALL
SELECT NULL, * EXCLUDE (file_id, line_no)
FROM good_trip_records
WHERE file_id NOT IN (SELECT file_id FROM typed_trip_records WHERE is_long OR unfit_column NOT NULL)
  AND file_id NOT IN (SELECT file_id FROM archived_values ANTI JOIN trip_columns USING (name))
