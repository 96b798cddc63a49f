-- Trips by way of payment per week and pickup borough, and the tip rate on cards.
-- uses: zone_names
SELECT date_trunc('week', tpep_pickup_datetime)::DATE AS week_start, borough AS pickup_borough,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       count(*) FILTER (payment_type NOT IN (1, 2)) AS other_trips,
       count(*) FILTER (payment_type IS NULL) AS unknown_trips,
       sum(tip_amount) FILTER (payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0)
       / sum(fare_amount) FILTER (payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0)
           AS card_tip_rate
FROM taxi_trips LEFT JOIN zone_names ON locationid = pulocationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
