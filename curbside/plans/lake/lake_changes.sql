-- Each put or delete once, with the time of its object's next one.
SELECT *,
       lead(event_time) OVER (PARTITION BY object_name ORDER BY event_time, event_id) AS followed_at,
       event_time + INTERVAL 30 DAY AS expires_at
FROM (SELECT DISTINCT * FROM lake_events WHERE event_kind IN ('put', 'delete'))
