-- The records of the trip files that fit the columns of the first file that fits its own.
-- uses: archived_values
WITH cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS index,
           dense_rank() OVER (ORDER BY uploaded_at, file_id) AS turn
    FROM archived_values JOIN csv_files USING (file_id, feed)
    WHERE feed = 'trips'
), own AS (
    SELECT turn, name, NOT bool_or(is_long OR NOT is_first_of_name) AS is_whole,
           CASE WHEN name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime') THEN 'TIMESTAMP'
                WHEN bool_and(form = 'BIGINT') FILTER (index < 100000) THEN 'BIGINT'
                WHEN bool_and(form IN ('BIGINT', 'DOUBLE')) FILTER (index < 100000) THEN 'DOUBLE'
                WHEN bool_and(form = 'BOOLEAN') FILTER (index < 100000) THEN 'BOOLEAN'
                ELSE 'STRING' END AS type,
           ['STRING', if(count(text) = count(whole), 'BIGINT', ''),
            if(count(text) = count(number), 'DOUBLE', ''),
            if(count(text) = count(truth), 'BOOLEAN', ''),
            if(count(text) = count(moment), 'TIMESTAMP', '')] AS fits
    FROM cells
    GROUP BY turn, name
), founding AS (
    SELECT turn AS first_turn, name, type AS table_type
    FROM own
    WHERE turn = (SELECT turn FROM own GROUP BY turn
                  HAVING bool_and(is_whole AND list_contains(fits, type)) ORDER BY turn LIMIT 1)
)
SELECT file_id, index,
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
FROM cells
WHERE turn IN (SELECT turn FROM own LEFT JOIN founding USING (name) GROUP BY turn
               HAVING bool_and((is_whole AND turn >= first_turn
                                AND list_contains(fits, table_type)) IS TRUE))
GROUP BY file_id, index
