-- The versions that were live on 1 June 2021, and what has become of them by 15 June.
-- uses: lake_changes
WITH live AS (
    SELECT *
    FROM (SELECT *, unnest([TIMESTAMP '2021-06-01', TIMESTAMP '2021-06-15']) AS as_of FROM lake_changes)
    WHERE event_kind = 'put' AND event_time <= as_of AND least(followed_at, expires_at) > as_of
)
SELECT past.object_name, past.event_id, past.event_time, past.size_bytes, past.content_hash,
       present.event_id AS present_event_id,
       CASE WHEN past.expires_at <= TIMESTAMP '2021-06-15' THEN 'lost'
            WHEN past.event_id = present.event_id THEN 'keep'
            ELSE 'restore' END AS restore_action
FROM live AS past
LEFT JOIN live AS present ON present.object_name = past.object_name AND present.as_of > past.as_of
WHERE past.as_of = TIMESTAMP '2021-06-01'
