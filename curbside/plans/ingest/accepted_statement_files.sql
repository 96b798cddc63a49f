-- The statement files with the first file's header and no long record.
-- uses: archived_records
SELECT file_id
FROM csv_files
WHERE feed = 'statements'
  AND header_line = (SELECT arg_min(header_line, file_id) FROM csv_files WHERE feed = 'statements')
  AND file_id NOT IN (SELECT file_id FROM archived_records WHERE is_long)
