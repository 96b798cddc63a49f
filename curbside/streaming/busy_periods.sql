-- Each key's runs of pickups that are at most 15 minutes apart.
WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS moment,
           moment > lag(moment) OVER (PARTITION BY pulocationid ORDER BY moment) + INTERVAL 15 MINUTE
               AS after_lull
    FROM taxi_trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
SELECT pulocationid, min(moment) AS first_pickup, max(moment) AS last_pickup, count(*) AS trips
FROM (SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY pulocationid ORDER BY moment) AS lulls
      FROM pickups)
GROUP BY pulocationid, lulls
