-- What each top folder of the lake holds at every midnight.
-- uses: lake_changes
SELECT CASE WHEN contains(object_name, '/') THEN split_part(object_name, '/', 1) ELSE '' END AS folder,
       midnight::DATE AS storage_day, count(*) AS versions_held,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes_held,
       coalesce(sum(size_bytes) FILTER (followed_at <= midnight), 0)::BIGINT AS superseded_bytes
FROM (SELECT *, unnest(range(event_time::DATE::TIMESTAMP, expires_at, INTERVAL 1 DAY)) AS midnight
      FROM lake_changes WHERE event_kind = 'put')
WHERE midnight >= event_time
GROUP BY ALL
