-- Trips, revenue and mean distance per month and pickup key.
-- uses: zone_names
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, pulocationid,
       loc AS pickup_loc, count(*) AS trips,
       coalesce(sum(round(fare_amount * 100)::BIGINT), 0)::BIGINT AS fare_cents,
       coalesce(sum(round(tip_amount * 100)::BIGINT), 0)::BIGINT AS tip_cents,
       coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS total_cents,
       avg(trip_distance) FILTER (trip_distance > 0) AS mean_miles
FROM taxi_trips LEFT JOIN zone_names ON locationid = pulocationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
