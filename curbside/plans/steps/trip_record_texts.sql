-- Every trip record's fields as text, with missing markers as null.
-- uses: archived_values, trip_columns
SELECT file_id, line_no,
       max(text) FILTER (name = 'vendorid') AS vendorid,
       max(text) FILTER (name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
       max(text) FILTER (name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
       max(text) FILTER (name = 'passenger_count') AS passenger_count,
       max(text) FILTER (name = 'trip_distance') AS trip_distance,
       max(text) FILTER (name = 'ratecodeid') AS ratecodeid,
       max(text) FILTER (name = 'store_and_fwd_flag') AS store_and_fwd_flag,
       max(text) FILTER (name = 'pulocationid') AS pulocationid,
       max(text) FILTER (name = 'dolocationid') AS dolocationid,
       max(text) FILTER (name = 'payment_type') AS payment_type,
       max(text) FILTER (name = 'fare_amount') AS fare_amount,
       max(text) FILTER (name = 'extra') AS extra,
       max(text) FILTER (name = 'mta_tax') AS mta_tax,
       max(text) FILTER (name = 'tip_amount') AS tip_amount,
       max(text) FILTER (name = 'tolls_amount') AS tolls_amount,
       max(text) FILTER (name = 'improvement_surcharge') AS improvement_surcharge,
       max(text) FILTER (name = 'total_amount') AS total_amount,
       max(text) FILTER (name = 'congestion_surcharge') AS congestion_surcharge,
       any_value(others) AS other_values, bool_or(is_long) AS is_long
FROM archived_values
JOIN (SELECT file_id, line_no,
             list_filter(texts, lambda each, place:
                 NOT list_contains(standard, lower(coalesce(header[place], '')))
                 OR list_position(names, lower(header[place])) < place) AS others
      FROM (SELECT *, [lower(given) FOR given IN header] AS names,
                   (SELECT list(name) FROM trip_columns) AS standard
            FROM archived_records)) USING (file_id, line_no)
WHERE feed = 'trips' AND is_first_of_name
GROUP BY file_id, line_no
