-- Every bad trip record with its first fault.
-- uses: typed_trip_records
SELECT file_id, line_no, record_text,
       CASE WHEN is_long THEN 'long_record'
            WHEN unfit_column LIKE 'tpep%' THEN 'bad_timestamp'
            ELSE 'bad_number' END AS reason,
       CASE WHEN NOT is_long THEN unfit_column END AS column_name,
       CASE WHEN NOT is_long THEN unfit_text END AS bad_value
FROM typed_trip_records JOIN trip_records USING (file_id, line_no)
WHERE is_long OR unfit_column IS NOT NULL
