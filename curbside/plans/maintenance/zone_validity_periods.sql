-- Each zone's values with the time from which, and until which, they held.
-- uses: typed_zone_records
WITH editions AS (
    SELECT uploaded_at, max(file_id) AS file_id FROM csv_files WHERE feed = 'zones' GROUP BY 1
), held AS (
    SELECT DISTINCT ON (file_id, locationid)
           file_id, locationid, struct_pack(borough, zone_name, service_zone) AS zone
    FROM typed_zone_records
    WHERE is_good AND locationid IS NOT NULL
    ORDER BY borough NULLS LAST, zone_name NULLS LAST, service_zone NULLS LAST
), changes AS (
    SELECT locationid, uploaded_at, zone
    FROM (SELECT *, unnest((SELECT list(DISTINCT locationid) FROM held)) AS locationid FROM editions)
    LEFT JOIN held USING (file_id, locationid)
    QUALIFY zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY locationid ORDER BY uploaded_at)
)
SELECT locationid, uploaded_at AS valid_from,
       lead(uploaded_at) OVER (PARTITION BY locationid ORDER BY uploaded_at) AS valid_to,
       zone.borough, zone.zone_name, zone.service_zone
FROM changes
QUALIFY zone IS NOT NULL
