-- The records of the accepted trip files that have no malformed time, in chunks of 100,000.
-- uses: archived_values, accepted_trip_files
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS index,
       (row_number() OVER (ORDER BY file_id, line_no) - 1) // 100000 AS chunk_id,
       max(whole) FILTER (name = 'vendorid') AS vendorid,
       max(moment) FILTER (name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
       max(moment) FILTER (name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
       max(number) FILTER (name = 'passenger_count') AS passenger_count,
       max(number) FILTER (name = 'trip_distance') AS trip_distance,
       max(number) FILTER (name = 'ratecodeid') AS ratecodeid,
       max(text) FILTER (name = 'store_and_fwd_flag') AS store_and_fwd_flag,
       max(whole) FILTER (name = 'pulocationid') AS pulocationid,
       max(whole) FILTER (name = 'dolocationid') AS dolocationid,
       max(whole) FILTER (name = 'payment_type') AS payment_type,
       max(number) FILTER (name = 'fare_amount') AS fare_amount,
       max(number) FILTER (name = 'extra') AS extra,
       max(number) FILTER (name = 'mta_tax') AS mta_tax,
       max(number) FILTER (name = 'tip_amount') AS tip_amount,
       max(number) FILTER (name = 'tolls_amount') AS tolls_amount,
       max(number) FILTER (name = 'improvement_surcharge') AS improvement_surcharge,
       max(number) FILTER (name = 'total_amount') AS total_amount,
       max(number) FILTER (name = 'congestion_surcharge') AS congestion_surcharge
FROM archived_values JOIN accepted_trip_files USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM archived_values
                      WHERE name LIKE 'tpep%' AND text IS NOT NULL AND moment IS NULL)
GROUP BY file_id, line_no
