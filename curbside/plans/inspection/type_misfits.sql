-- The values of later trip files that don't fit the types of the first.
-- uses: archived_values
WITH first_file AS (
    SELECT * FROM archived_files WHERE feed = 'trips' ORDER BY file_id LIMIT 1
), trip_values AS (
    SELECT *, file_id IN (SELECT file_id FROM first_file) AS in_first_file
    FROM archived_values
    WHERE feed = 'trips' AND is_first_of_name AND NOT is_long AND text IS NOT NULL
), first_types AS (
    SELECT name,
           CASE WHEN name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime') THEN 'TIMESTAMP_NTZ'
                WHEN bool_and(form = 'BIGINT') THEN 'BIGINT'
                WHEN bool_and(form IN ('BIGINT', 'DOUBLE')) THEN 'DOUBLE'
                WHEN bool_and(form = 'BOOLEAN') THEN 'BOOLEAN'
                ELSE 'STRING' END AS first_type
    FROM (SELECT DISTINCT lower(unnest(header)) AS name FROM first_file)
    LEFT JOIN (SELECT * FROM trip_values WHERE in_first_file) USING (name)
    GROUP BY name
), checked AS (
    SELECT *,
           text IS NOT NULL AND CASE first_type WHEN 'BIGINT' THEN whole IS NULL
                                                WHEN 'DOUBLE' THEN number IS NULL
                                                WHEN 'BOOLEAN' THEN truth IS NULL
                                                WHEN 'TIMESTAMP_NTZ' THEN moment IS NULL
                                                ELSE false END AS is_unfit
    FROM first_types LEFT JOIN (SELECT * FROM trip_values WHERE NOT in_first_file) USING (name)
)
SELECT name AS column_name, first_type, count(text) AS later_values,
       count(*) FILTER (is_unfit) AS unfit_values,
       count(DISTINCT file_id) FILTER (is_unfit) AS unfit_files,
       first(text ORDER BY file_id, line_no) FILTER (is_unfit) AS first_unfit_value
FROM checked
GROUP BY ALL
