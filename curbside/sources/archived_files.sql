-- The archive's file list, with each header split into unquoted names.
SELECT *,
       [CASE WHEN name LIKE '"%"' THEN replace(name[2:-2], '""', '"') ELSE name END
        FOR name IN regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS header,
       row_number() OVER (PARTITION BY feed, file_path ORDER BY uploaded_at, file_id) AS version_no,
       version_no = count(*) OVER (PARTITION BY feed, file_path) AS is_newest_version,
       row_number() OVER (PARTITION BY feed ORDER BY uploaded_at DESC, file_id DESC) = 1 AS is_newest
FROM csv_files
