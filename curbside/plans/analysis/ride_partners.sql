-- Every trip with the others on its route that start within five minutes.
SELECT own.trip_id, count(*) AS partners,
       sum(coalesce(other.passenger_count, 0))::BIGINT AS partner_passengers,
       min(abs(epoch_us(own.tpep_pickup_datetime) - epoch_us(other.tpep_pickup_datetime))) / 1e6
           AS nearest_seconds
FROM taxi_trips AS own JOIN taxi_trips AS other USING (pulocationid, dolocationid)
WHERE own.trip_id <> other.trip_id
  AND abs(epoch_us(own.tpep_pickup_datetime) - epoch_us(other.tpep_pickup_datetime)) <= 300000000
GROUP BY own.trip_id
