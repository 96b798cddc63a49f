-- Trips and revenue between boroughs, with all subtotals.
-- uses: zone_names
SELECT ['pair', 'pickup', 'dropoff', 'all'][1 + grouping(pickup.borough, dropoff.borough)] AS grain,
       pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, count(*) AS trips,
       coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS total_cents
FROM taxi_trips
LEFT JOIN zone_names AS pickup ON pickup.locationid = pulocationid
LEFT JOIN zone_names AS dropoff ON dropoff.locationid = dolocationid
GROUP BY CUBE (pickup.borough, dropoff.borough)
