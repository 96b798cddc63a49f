-- Pickups per key, weekday and hour, as a share and against the city's share.
SELECT *, trips / sum(trips) OVER (PARTITION BY pulocationid) AS zone_share,
       zone_share / (sum(trips) OVER (PARTITION BY week_day, day_hour) / sum(trips) OVER ()) AS lift
FROM (SELECT pulocationid, isodow(tpep_pickup_datetime)::INTEGER AS week_day,
             hour(tpep_pickup_datetime)::INTEGER AS day_hour, count(*) AS trips
      FROM taxi_trips
      WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
      GROUP BY ALL)
