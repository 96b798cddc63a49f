-- How the header of each trip file differs from the standard one.
-- uses: file_shapes, trip_columns
WITH given AS (
    SELECT file_id, lower(spelling) AS name, min(place) AS place, arg_min(spelling, place) AS spelling
    FROM (SELECT file_id, unnest(range(1, len(header) + 1)) AS place, unnest(header) AS spelling
          FROM archived_files WHERE feed = 'trips')
    GROUP BY 1, 2
), expected AS (
    SELECT file_id, trip_columns.* FROM csv_files JOIN trip_columns ON feed = 'trips'
)
SELECT file_id, name AS column_name,
       CASE WHEN column_no IS NULL THEN 'added'
            WHEN place IS NULL THEN 'missing'
            WHEN place <> column_no THEN 'moved'
            WHEN given.spelling <> expected.spelling THEN 'respelled' END AS drift,
       column_no AS standard_no, place::INTEGER AS file_no, row_count
FROM given FULL JOIN expected USING (file_id, name) JOIN file_shapes USING (file_id)
WHERE drift IS NOT NULL
