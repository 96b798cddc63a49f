-- Each day's figures from the files in force just before and after each delivery, where they differ.
-- uses: good_trip_records
WITH turns AS (
    SELECT file_id, file_path, row_number() OVER (ORDER BY uploaded_at, file_id) AS turn
    FROM csv_files
    WHERE feed = 'trips'
), days AS (
    SELECT file_id, tpep_pickup_datetime::DATE AS trip_day, count(*) AS trips,
           coalesce(sum(round(total_amount * 100)::BIGINT), 0) AS cents
    FROM good_trip_records
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), lives AS (
    SELECT file_id, turn AS since,
           lead(turn, 1, 2147483647) OVER (PARTITION BY file_path ORDER BY turn) - 1 AS through
    FROM turns
)
SELECT turns.file_id, trip_day,
       sum(if(turn - 1 BETWEEN since AND through, trips, 0))::BIGINT AS trips_before,
       sum(if(turn BETWEEN since AND through, trips, 0))::BIGINT AS trips_after,
       sum(if(turn - 1 BETWEEN since AND through, cents, 0))::BIGINT AS cents_before,
       sum(if(turn BETWEEN since AND through, cents, 0))::BIGINT AS cents_after
FROM days JOIN lives USING (file_id) JOIN turns ON turn >= since
GROUP BY turns.file_id, trip_day
HAVING trips_before <> trips_after OR cents_before <> cents_after
