-- The trips by how many days they lie before the median day of their batch of 64 in arrival order.
SELECT days_late, count(*) AS trips,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM (SELECT (quantile_disc(tpep_pickup_datetime::DATE, 0.5) OVER (PARTITION BY batch)
              - tpep_pickup_datetime::DATE)::INTEGER AS days_late
      FROM (SELECT *, (row_number() OVER (ORDER BY trip_id) - 1) // 64 AS batch
            FROM taxi_trips
            WHERE tpep_pickup_datetime IS NOT NULL))
GROUP BY days_late
