-- All trip records with their position.
-- uses: archived_records
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS index, file_id,
       list_resize(texts, greatest(len(header), len(texts))) AS field_values, is_long
FROM archived_records
WHERE feed = 'trips'
