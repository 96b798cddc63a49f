-- The ten busiest routes from each borough.
-- uses: zone_names
SELECT borough AS pickup_borough,
       row_number() OVER (PARTITION BY borough ORDER BY trips DESC, pulocationid, dolocationid)::INTEGER
           AS place,
       pulocationid, dolocationid, trips,
       trips / sum(trips) OVER (PARTITION BY borough) AS borough_share
FROM (SELECT borough, pulocationid, dolocationid, count(*) AS trips
      FROM taxi_trips JOIN zone_names ON locationid = pulocationid
      WHERE borough IS NOT NULL AND dolocationid IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
