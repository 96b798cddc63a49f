-- The columns of the standard trip header.
SELECT *, lower(spelling) AS name
FROM (VALUES (1, 'VendorID', 'BIGINT'),
             (2, 'tpep_pickup_datetime', 'TIMESTAMP'),
             (3, 'tpep_dropoff_datetime', 'TIMESTAMP'),
             (4, 'passenger_count', 'BIGINT'),
             (5, 'trip_distance', 'DOUBLE'),
             (6, 'RatecodeID', 'BIGINT'),
             (7, 'store_and_fwd_flag', 'STRING'),
             (8, 'PULocationID', 'BIGINT'),
             (9, 'DOLocationID', 'BIGINT'),
             (10, 'payment_type', 'BIGINT'),
             (11, 'fare_amount', 'DOUBLE'),
             (12, 'extra', 'DOUBLE'),
             (13, 'mta_tax', 'DOUBLE'),
             (14, 'tip_amount', 'DOUBLE'),
             (15, 'tolls_amount', 'DOUBLE'),
             (16, 'improvement_surcharge', 'DOUBLE'),
             (17, 'total_amount', 'DOUBLE'),
             (18, 'congestion_surcharge', 'DOUBLE')) AS standard (column_no, spelling, type)
