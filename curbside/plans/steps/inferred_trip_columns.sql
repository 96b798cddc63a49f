-- The columns of an empty table made for the accepted trip files.
-- uses: archived_values, accepted_trip_files
SELECT 'index' AS column_name, 'BIGINT' AS data_type, 0::BIGINT AS row_count
UNION ALL
SELECT spelling,
       CASE WHEN bool_and(form = 'BIGINT') THEN 'BIGINT'
            WHEN bool_and(form IN ('BIGINT', 'DOUBLE')) THEN 'DOUBLE'
            WHEN bool_and(form = 'BOOLEAN') THEN 'BOOLEAN'
            ELSE 'STRING' END,
       0
FROM trip_columns LEFT JOIN (archived_values JOIN accepted_trip_files USING (file_id)) USING (name)
GROUP BY spelling
