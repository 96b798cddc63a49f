-- Every archived zone record read by name, and whether it is good.
-- uses: archived_values
SELECT file_id, line_no,
       max(whole) FILTER (name = 'locationid') AS locationid,
       max(text) FILTER (name = 'borough') AS borough,
       max(text) FILTER (name = 'zone') AS zone_name,
       max(text) FILTER (name = 'service_zone') AS service_zone,
       NOT bool_or(is_long OR name = 'locationid' AND text IS NOT NULL AND whole IS NULL) AS is_good
FROM archived_values
WHERE feed = 'zones' AND is_first_of_name
GROUP BY file_id, line_no
