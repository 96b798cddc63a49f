-- Every key's pickups on every day of the first quarter of 2021, with their trend.
WITH counts AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS trip_day, count(*) AS pickups
    FROM taxi_trips
    WHERE pulocationid IS NOT NULL AND trip_day BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
    GROUP BY ALL
), series AS (
    SELECT pulocationid, trip_day, coalesce(pickups, 0) AS trips
    FROM (SELECT pulocationid, DATE '2021-01-01' + unnest(range(90))::INTEGER AS trip_day
          FROM (SELECT DISTINCT pulocationid FROM counts))
    LEFT JOIN counts USING (pulocationid, trip_day)
)
SELECT *, avg(trips) OVER (in_order ROWS 6 PRECEDING) AS mean_7_days,
       trips - lag(trips, 7) OVER in_order AS week_change
FROM series
WINDOW in_order AS (PARTITION BY pulocationid ORDER BY trip_day)
