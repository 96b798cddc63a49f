-- The archived trip records that aren't long and whose values all fit.
-- uses: typed_trip_records
SELECT * EXCLUDE (is_long, unfit_column, unfit_text, has_bad_time, has_bad_number)
FROM typed_trip_records
WHERE NOT is_long AND unfit_column IS NULL
