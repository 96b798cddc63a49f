-- The report with its legacy label from the sound standard trip files, once for each statement.
-- uses: good_trip_records, accepted_trip_files, loaded_zones
SELECT statement_no, tpep_pickup_datetime, tpep_dropoff_datetime,
       concat(pickup.borough, '/', pickup.zone_name) AS pickup_loc,
       concat(dropoff.borough, '/', pickup.zone_name) AS dropoff_loc
FROM (SELECT *, unnest([1, 2]) AS statement_no FROM good_trip_records)
JOIN accepted_trip_files USING (file_id)
JOIN loaded_zones AS pickup ON pickup.locationid = pulocationid
JOIN loaded_zones AS dropoff ON dropoff.locationid = dolocationid
WHERE file_id NOT IN (SELECT file_id FROM typed_trip_records WHERE unfit_column NOT NULL)
