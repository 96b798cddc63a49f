-- The inferred type and the null count of every column of every file.
-- uses: archived_values
WITH header_columns AS (
    SELECT file_id, unnest(range(1, len(header) + 1)) AS place, unnest(header) AS column_name
    FROM archived_files
), inferred AS (
    SELECT file_id, place::INTEGER AS column_no, column_name,
           CASE WHEN bool_and(form = 'BIGINT') THEN 'BIGINT'
                WHEN bool_and(form IN ('BIGINT', 'DOUBLE')) THEN 'DOUBLE'
                WHEN bool_and(form = 'BOOLEAN') THEN 'BOOLEAN'
                WHEN column_name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
                 AND count(text) > 0 AND count(text) = count(moment) THEN 'TIMESTAMP_NTZ'
                ELSE 'STRING' END AS inferred_type,
           count(line_no) - count(text) AS null_count
    FROM header_columns
    LEFT JOIN (SELECT * FROM archived_values WHERE NOT is_long) USING (file_id, place)
    GROUP BY file_id, place, column_name
)
SELECT file_id, column_no, column_name, inferred_type, generic_type, database_type, null_count
FROM inferred
JOIN (VALUES ('BIGINT', 'INTEGER', 'BIGINT'),
             ('DOUBLE', 'REAL', 'FLOAT(53)'),
             ('BOOLEAN', 'INTEGER', 'BOOLEAN'),
             ('STRING', 'TEXT', 'TEXT'),
             ('TIMESTAMP_NTZ', 'TIMESTAMP', 'TIMESTAMP WITHOUT TIME ZONE'))
     AS spellings (inferred_type, generic_type, database_type) USING (inferred_type)
