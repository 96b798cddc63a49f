-- Trips, riders, revenue and pickup zones of each day.
SELECT tpep_pickup_datetime::DATE AS trip_day, count(*) AS trips,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS total_cents,
       count(DISTINCT pulocationid) AS pickup_zones
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1
