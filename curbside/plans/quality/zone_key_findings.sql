-- Every zone key with its lookup rows, its trips and the gravest finding.
SELECT *,
       CASE WHEN lookup_rows = 0 THEN 'missing'
            WHEN lookup_variants > 1 THEN 'conflicting'
            WHEN lookup_rows > 1 THEN 'repeated'
            WHEN pickups + dropoffs = 0 THEN 'unused'
            ELSE 'ok' END AS finding
FROM (SELECT zone_key AS locationid,
             (SELECT count(*) FROM taxi_zones AS z WHERE z.locationid = zone_key) AS lookup_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_zones) AS z
              WHERE z.locationid = zone_key) AS lookup_variants,
             (SELECT count(*) FROM taxi_trips WHERE pulocationid = zone_key) AS pickups,
             (SELECT count(*) FROM taxi_trips WHERE dolocationid = zone_key) AS dropoffs
      FROM (SELECT locationid AS zone_key FROM taxi_zones
            UNION SELECT pulocationid FROM taxi_trips
            UNION SELECT dolocationid FROM taxi_trips)
      WHERE zone_key IS NOT NULL)
