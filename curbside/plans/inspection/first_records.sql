-- The first five records of every file, short ones padded.
-- uses: archived_records
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS index,
       list_resize(texts, greatest(len(texts), len(header))) AS field_values
FROM archived_records
QUALIFY index < 5
