-- Every archived record: its unquoted fields, and the same with missing markers as null.
-- uses: archived_files
SELECT file_id, feed, line_no, record_text, header,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
       [CASE WHEN NOT list_contains(
                 ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], field)
             THEN field END
        FOR field IN fields] AS texts,
       len(fields) > len(header) AS is_long
FROM (SELECT 'trips' AS feed, * FROM trip_records
      UNION ALL SELECT 'zones', * FROM zone_records
      UNION ALL SELECT 'statements', * FROM statement_records)
JOIN archived_files USING (feed, file_id)
WHERE NOT regexp_full_match(record_text, ' *')
