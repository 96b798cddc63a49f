-- The records of the newest zone file that has no bad one.
-- uses: typed_zone_records
SELECT locationid, borough, zone_name, service_zone
FROM typed_zone_records
WHERE file_id = (SELECT file_id FROM csv_files
                 WHERE feed = 'zones'
                   AND file_id NOT IN (SELECT file_id FROM typed_zone_records WHERE NOT is_good)
                 ORDER BY uploaded_at DESC, file_id DESC LIMIT 1)
