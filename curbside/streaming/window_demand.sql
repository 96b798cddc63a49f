-- Trips and revenue per pickup key in one-hour windows that start every quarter of an hour.
SELECT pulocationid,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(earlier) AS window_start,
       count(*) AS trips, coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS total_cents
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM taxi_trips)
WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
