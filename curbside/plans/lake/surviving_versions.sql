-- The versions that are less than 30 days old on 15 June 2021.
-- uses: lake_changes
SELECT event_id, object_name, event_time, size_bytes,
       ((epoch_us(as_of) - epoch_us(event_time)) // 86400000000)::INTEGER AS age_days,
       coalesce(followed_at > as_of, true) AS is_current
FROM (SELECT *, TIMESTAMP '2021-06-15' AS as_of FROM lake_changes)
WHERE event_kind = 'put' AND event_time <= as_of AND expires_at > as_of
