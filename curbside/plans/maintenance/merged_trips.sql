-- The trips table after the latest delivered record of each trip is merged into it.
-- uses: good_trip_records
WITH winners AS (
    SELECT records.* EXCLUDE (file_id, line_no)
    FROM good_trip_records AS records JOIN csv_files AS files ON files.file_id = records.file_id
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY uploaded_at DESC, records.file_id DESC, line_no DESC) = 1
), offered AS (
    SELECT struct_pack(*COLUMNS(*)) AS new FROM winners
), present AS (
    SELECT trip_id, struct_pack(*COLUMNS(* EXCLUDE (trip_id))) AS old FROM taxi_trips
)
SELECT trip_id, unnest(coalesce(new, old)),
       CASE WHEN trip_id IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'untouched'
            WHEN new IS NOT DISTINCT FROM old THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM present FULL JOIN offered
  ON old.vendorid IS NOT DISTINCT FROM new.vendorid
 AND old.tpep_pickup_datetime IS NOT DISTINCT FROM new.tpep_pickup_datetime
 AND old.tpep_dropoff_datetime IS NOT DISTINCT FROM new.tpep_dropoff_datetime
 AND old.pulocationid IS NOT DISTINCT FROM new.pulocationid
 AND old.dolocationid IS NOT DISTINCT FROM new.dolocationid
