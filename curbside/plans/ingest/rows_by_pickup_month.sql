-- The good records of each current trip file, counted by pickup month.
-- uses: good_trip_records
SELECT file_id, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       date_diff('month', pickup_month, file_month)::INTEGER AS months_late,
       count(*) AS row_count
FROM good_trip_records JOIN archived_files USING (file_id)
WHERE is_newest_version
GROUP BY ALL
