-- The unquoted fields of every statement record.
-- uses: archived_records
SELECT file_id, fields FROM archived_records WHERE feed = 'statements'
