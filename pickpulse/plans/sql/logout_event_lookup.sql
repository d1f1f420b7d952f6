-- For each logout, the worker's events after the previous logout batch up to its own.
WITH lo AS (
  SELECT user_id, batch_id AS logout_batch, time_stamp AS logout_time FROM archived_events
  WHERE event_type = 'LoggedOut'
), lb AS (SELECT DISTINCT user_id, logout_batch FROM lo),
prev AS (
  SELECT user_id, logout_batch,
         lag(logout_batch) OVER (PARTITION BY user_id ORDER BY logout_batch) AS prev_batch
  FROM lb
)
SELECT lo.user_id, lo.logout_time, lo.logout_batch, e.batch_id, e.time_stamp, e.event_type
FROM lo JOIN prev USING (user_id, logout_batch)
JOIN archived_events e ON e.user_id = lo.user_id AND e.batch_id <= lo.logout_batch
 AND (prev.prev_batch IS NULL OR e.batch_id > prev.prev_batch)
