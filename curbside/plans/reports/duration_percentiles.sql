-- Interpolated percentiles of each route's travel time.
SELECT pulocationid, dolocationid, count(*) AS trips,
       quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds,
       quantile_cont(seconds, 0.99) AS p99_seconds
FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds
      FROM taxi_trips)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0
GROUP BY ALL
