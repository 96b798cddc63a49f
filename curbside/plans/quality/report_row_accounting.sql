-- Per pickup day, what becomes of the trips in the zone report.
SELECT tpep_pickup_datetime::DATE AS trip_day, count(*) AS trips,
       count(*) FILTER (lacks_key) AS null_key_trips,
       count(*) FILTER (NOT lacks_key AND copies = 0) AS unmatched_trips,
       count(*) FILTER (copies > 0) AS reported_trips,
       count(*) FILTER (copies > 1) AS multiplied_trips,
       sum(copies)::BIGINT AS report_rows
FROM (SELECT tpep_pickup_datetime, pulocationid IS NULL OR dolocationid IS NULL AS lacks_key,
             (SELECT count(*) FROM taxi_zones WHERE locationid = pulocationid)
             * (SELECT count(*) FROM taxi_zones WHERE locationid = dolocationid) AS copies
      FROM taxi_trips)
GROUP BY 1
