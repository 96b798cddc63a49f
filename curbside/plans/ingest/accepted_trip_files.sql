-- The trip files with the standard header and no long record.
-- uses: archived_records, trip_columns
SELECT file_id
FROM csv_files
WHERE feed = 'trips'
  AND header_line = (SELECT string_agg(spelling, ',' ORDER BY column_no) FROM trip_columns)
  AND file_id NOT IN (SELECT file_id FROM archived_records WHERE is_long)
