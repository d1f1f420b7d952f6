-- Picks each logged-in worker made strictly after their current login time.
WITH login AS (
  SELECT user_id, arg_max(time_stamp, (batch_id, time_stamp)) AS login_time
  FROM archived_events WHERE event_type = 'LoggedIn' GROUP BY user_id
)
SELECT l.user_id, l.login_time,
       (SELECT count(*) FROM archived_events p
         WHERE p.user_id = l.user_id AND p.event_type = 'PickConfirm'
           AND p.time_stamp > l.login_time) AS picks
FROM login l
