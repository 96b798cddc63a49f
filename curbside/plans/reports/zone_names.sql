-- The least label and the least borough of each zone key.
SELECT locationid, min(concat(borough, '/', zone_name)) AS loc, min(borough) AS borough
FROM taxi_zones
GROUP BY locationid
