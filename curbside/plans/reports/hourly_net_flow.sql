-- Arrivals and departures per key and hour, and the balance since midnight.
SELECT *, arrivals - departures AS net_flow,
       sum(arrivals - departures)
           OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM (SELECT locationid, date_trunc('hour', moment) AS hour_start,
             count(*) FILTER (arrives) AS arrivals, count(*) FILTER (NOT arrives) AS departures
      FROM (SELECT pulocationid AS locationid, tpep_pickup_datetime AS moment, false AS arrives
            FROM taxi_trips
            UNION ALL SELECT dolocationid, tpep_dropoff_datetime, true FROM taxi_trips)
      WHERE locationid IS NOT NULL AND moment IS NOT NULL
      GROUP BY ALL)
