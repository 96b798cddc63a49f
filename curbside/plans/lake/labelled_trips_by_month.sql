-- The zone report with the month that each row is exported under.
-- uses: labelled_trips
SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month, *
FROM labelled_trips
