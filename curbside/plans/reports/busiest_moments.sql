-- The most trips under way at once on each day with a pickup.
WITH forward AS (
    SELECT * FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), levels AS (
    SELECT moment, count(*) FILTER (step = 1) AS started, sum(sum(step)) OVER (ORDER BY moment) AS level
    FROM (SELECT tpep_pickup_datetime AS moment, 1 AS step FROM forward
          UNION ALL SELECT tpep_dropoff_datetime, -1 FROM forward
          UNION ALL SELECT tpep_pickup_datetime::DATE::TIMESTAMP, 0 FROM forward)
    GROUP BY moment
)
SELECT moment::DATE AS trip_day, sum(started)::BIGINT AS started_trips,
       max(level)::BIGINT AS peak_trips, first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
GROUP BY 1
HAVING started_trips > 0
