-- The rows that a trip file has more or less often than the version before it.
-- uses: good_trip_records
SELECT old.file_id AS old_file_id, new.file_id AS new_file_id, records.* EXCLUDE (file_id, line_no),
       count(*) FILTER (records.file_id = old.file_id) AS old_copies,
       count(*) FILTER (records.file_id = new.file_id) AS new_copies
FROM archived_files AS old
JOIN archived_files AS new
  ON new.feed = old.feed AND new.file_path = old.file_path AND new.version_no = old.version_no + 1
JOIN good_trip_records AS records ON records.file_id IN (old.file_id, new.file_id)
GROUP BY ALL
HAVING old_copies <> new_copies
