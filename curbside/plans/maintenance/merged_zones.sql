-- The lookup after the newest zone file is merged into it, with the trips of each key.
-- uses: typed_zone_records
WITH present AS (
    SELECT DISTINCT ON (locationid) locationid, struct_pack(borough, zone_name, service_zone) AS old
    FROM taxi_zones
    WHERE locationid IS NOT NULL
    ORDER BY borough NULLS LAST, zone_name NULLS LAST, service_zone NULLS LAST
), offered AS (
    SELECT DISTINCT ON (locationid) locationid, struct_pack(borough, zone_name, service_zone) AS new
    FROM typed_zone_records JOIN archived_files USING (file_id)
    WHERE is_newest AND is_good AND locationid IS NOT NULL
    ORDER BY borough NULLS LAST, zone_name NULLS LAST, service_zone NULLS LAST
), merged AS (
    SELECT locationid, unnest(coalesce(new, old)),
           CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'untouched'
                WHEN new IS NOT DISTINCT FROM old THEN 'confirmed'
                ELSE 'updated' END AS outcome
    FROM present FULL JOIN offered USING (locationid)
)
SELECT *, (SELECT count(*) FROM taxi_trips WHERE locationid IN (pulocationid, dolocationid)) AS trips
FROM merged
