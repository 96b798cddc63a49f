-- Which good trip records of which file fall into each chunk of 100,000.
-- uses: good_trip_records
SELECT position // 100000 AS chunk_id, file_id, count(*) AS row_count,
       min(position) AS first_index, max(position) AS last_index,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) - 1 AS position
      FROM good_trip_records)
GROUP BY ALL
