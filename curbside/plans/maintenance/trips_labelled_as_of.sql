-- Every trip with its labels from the zone edition in force at its pickup.
-- uses: typed_zone_records
WITH labels AS (
    SELECT file_id, locationid, min(concat(borough, '/', zone_name)) AS loc
    FROM typed_zone_records WHERE is_good GROUP BY ALL
), dated AS (
    SELECT *, (SELECT file_id FROM csv_files
               WHERE feed = 'zones' AND uploaded_at <= tpep_pickup_datetime
               ORDER BY uploaded_at DESC, file_id DESC LIMIT 1) AS zone_file_id
    FROM taxi_trips
)
SELECT trip_id, zone_file_id, pickup.loc AS pickup_loc, dropoff.loc AS dropoff_loc
FROM dated
LEFT JOIN labels AS pickup ON pickup.file_id = zone_file_id AND pickup.locationid = pulocationid
LEFT JOIN labels AS dropoff ON dropoff.file_id = zone_file_id AND dropoff.locationid = dolocationid
