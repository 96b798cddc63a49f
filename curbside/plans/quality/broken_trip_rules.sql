-- Every trip with every plausibility rule that it breaks.
SELECT * FROM (
    SELECT trip_id, unnest([
        CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time' END,
        CASE WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_zone' END,
        CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'not_forward' END,
        CASE WHEN tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'over_a_day' END,
        CASE WHEN trip_distance <= 0 THEN 'no_distance' END,
        CASE WHEN total_amount < 0 THEN 'negative_total' END,
        CASE WHEN round(total_amount * 100) <> list_sum([
                 round(coalesce(charge, 0) * 100)
                 FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                improvement_surcharge, congestion_surcharge]])
             THEN 'total_mismatch' END
    ]) AS rule_name
    FROM taxi_trips
)
WHERE rule_name IS NOT NULL
