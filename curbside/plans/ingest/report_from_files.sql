-- The good records of the current trip files, labelled from the newest zone file.
-- uses: good_trip_records, typed_zone_records
WITH zones AS (
    SELECT locationid, concat(borough, '/', zone_name) AS loc
    FROM typed_zone_records JOIN archived_files USING (file_id)
    WHERE is_newest AND is_good
)
SELECT file_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pickup.loc AS pickup_loc, dropoff.loc AS dropoff_loc
FROM good_trip_records
JOIN archived_files USING (file_id)
JOIN zones AS pickup ON pickup.locationid = pulocationid
JOIN zones AS dropoff ON dropoff.locationid = dolocationid
WHERE is_newest_version
