-- The pairs of trip files that share a record text.
-- uses: archived_records
WITH texts AS (
    SELECT DISTINCT file_id, record_text FROM archived_records WHERE feed = 'trips'
), contents AS (
    SELECT file_id, count(DISTINCT record_text) AS records,
           [header_line] || list(record_text ORDER BY line_no) AS content
    FROM archived_records JOIN csv_files USING (file_id)
    GROUP BY file_id, header_line
), kinds AS (
    SELECT file_id, records, dense_rank() OVER (ORDER BY content) AS kind FROM contents
), shared AS (
    SELECT a.file_id AS first_file_id, b.file_id AS second_file_id, count(*) AS shared_records
    FROM texts AS a JOIN texts AS b ON a.record_text = b.record_text AND a.file_id < b.file_id
    GROUP BY ALL
)
SELECT shared.*, a.records AS first_records, b.records AS second_records, a.kind = b.kind AS identical
FROM shared
JOIN kinds AS a ON a.file_id = first_file_id
JOIN kinds AS b ON b.file_id = second_file_id
