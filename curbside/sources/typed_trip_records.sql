-- Every archived trip record read by name, and the first column whose value doesn't fit.
-- uses: archived_values, trip_columns
SELECT file_id, line_no, is_long,
       max(whole) FILTER (name = 'vendorid') AS vendorid,
       max(moment) FILTER (name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
       max(moment) FILTER (name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
       max(whole) FILTER (name = 'passenger_count') AS passenger_count,
       max(number) FILTER (name = 'trip_distance') AS trip_distance,
       max(whole) FILTER (name = 'ratecodeid') AS ratecodeid,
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
       max(number) FILTER (name = 'congestion_surcharge') AS congestion_surcharge,
       arg_min(name, column_no) FILTER (is_unfit) AS unfit_column,
       arg_min(text, column_no) FILTER (is_unfit) AS unfit_text,
       bool_or(is_unfit AND type = 'TIMESTAMP') AS has_bad_time,
       bool_or(is_unfit AND type <> 'TIMESTAMP') AS has_bad_number
FROM (SELECT *,
             text IS NOT NULL AND CASE type WHEN 'BIGINT' THEN whole IS NULL
                                            WHEN 'DOUBLE' THEN number IS NULL
                                            WHEN 'TIMESTAMP' THEN moment IS NULL
                                            ELSE false END AS is_unfit
      FROM archived_values LEFT JOIN trip_columns USING (name)
      WHERE feed = 'trips' AND is_first_of_name)
GROUP BY file_id, line_no, is_long
