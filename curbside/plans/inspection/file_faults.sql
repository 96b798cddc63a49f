-- The irregular records of every trip file, and whether a strict load takes it.
-- uses: typed_trip_records
SELECT file_id,
       header_line = (SELECT string_agg(spelling, ',' ORDER BY column_no) FROM trip_columns)
           AS standard_header,
       coalesce(records, 0) AS row_count,
       coalesce(shorts, 0) AS short_records,
       coalesce(longs, 0) AS long_records,
       coalesce(bad_times, 0) AS bad_time_records,
       coalesce(bad_numbers, 0) AS bad_number_records,
       header_line = (SELECT string_agg(spelling, ',' ORDER BY column_no) FROM trip_columns)
           AND coalesce(longs + bad_times + bad_numbers, 0) = 0 AS loadable
FROM csv_files
LEFT JOIN (SELECT file_id, count(*) AS records,
                  count(*) FILTER (len(fields) < len(header)) AS shorts,
                  count(*) FILTER (typed.is_long) AS longs,
                  count(*) FILTER (has_bad_time AND NOT typed.is_long) AS bad_times,
                  count(*) FILTER (has_bad_number AND NOT typed.is_long) AS bad_numbers
           FROM typed_trip_records AS typed JOIN archived_records USING (file_id, line_no)
           GROUP BY file_id) USING (file_id)
WHERE feed = 'trips'
