-- Per trip file, the good records that the trips table has, has in another form, or lacks.
-- uses: good_trip_records
WITH present AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (trip_id))) AS data,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM taxi_trips
), offered AS (
    SELECT file_id, struct_pack(*COLUMNS(* EXCLUDE (file_id, line_no))) AS data,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM good_trip_records
), checked AS (
    SELECT file_id,
           EXISTS (SELECT 1 FROM present WHERE present.data IS NOT DISTINCT FROM offered.data) AS is_equal,
           EXISTS (SELECT 1 FROM present WHERE present.trip IS NOT DISTINCT FROM offered.trip) AS is_known
    FROM offered
)
SELECT file_id, count(*) FILTER (is_equal) AS loaded,
       count(*) FILTER (is_known AND NOT is_equal) AS corrections,
       count(*) FILTER (NOT is_known) AS new
FROM csv_files LEFT JOIN checked USING (file_id)
WHERE feed = 'trips'
GROUP BY file_id
