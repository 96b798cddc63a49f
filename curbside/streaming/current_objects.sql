-- The objects whose last event is a put, with their number of puts.
-- uses: lake_changes
SELECT object_name, event_id, event_time, size_bytes, content_hash,
       count(*) FILTER (event_kind = 'put') OVER (PARTITION BY object_name) AS version_count
FROM lake_changes
QUALIFY followed_at IS NULL AND event_kind = 'put'
