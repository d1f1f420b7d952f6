-- Open pick count and login time, for workers having both.
WITH reset AS (
  SELECT user_id, max(batch_id) FILTER (WHERE event_type = 'LoggedOut') AS reset_at
  FROM archived_events GROUP BY user_id
), opened AS (
  SELECT e.user_id, count(*) AS pick_count
  FROM archived_events e JOIN reset r USING (user_id)
  WHERE e.event_type = 'PickConfirm' AND (r.reset_at IS NULL OR e.batch_id > r.reset_at)
  GROUP BY e.user_id
), login AS (
  SELECT user_id, arg_max(time_stamp, (batch_id, time_stamp)) AS login_time
  FROM archived_events WHERE event_type = 'LoggedIn' GROUP BY user_id
)
SELECT user_id, pick_count, login_time FROM opened JOIN login USING (user_id)
