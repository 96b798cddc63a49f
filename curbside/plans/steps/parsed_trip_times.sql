-- Both times of every trip record, and what is wrong with it if anything.
-- uses: archived_values
SELECT file_id, line_no,
       max(moment) FILTER (name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
       max(moment) FILTER (name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
       CASE WHEN is_long THEN 'long_record' WHEN bool_or(is_bad) THEN 'bad_timestamp' END AS reason,
       arg_max(text, name) FILTER (is_bad AND NOT is_long) AS bad_value
FROM (SELECT *, name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
                AND text IS NOT NULL AND moment IS NULL AS is_bad
      FROM archived_values
      WHERE feed = 'trips' AND is_first_of_name)
GROUP BY file_id, line_no, is_long
