-- The number of records and header columns of every file.
-- uses: archived_records
SELECT file_id, files.feed, count(line_no) AS row_count, len(files.header)::INTEGER AS column_count
FROM archived_files AS files LEFT JOIN archived_records USING (file_id)
GROUP BY ALL
