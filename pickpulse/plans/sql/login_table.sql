-- Latest login per worker: greatest batch, then greatest time.
SELECT user_id, arg_max(time_stamp, (batch_id, time_stamp)) AS time_stamp, 'LoggedIn' AS event_type
FROM archived_events WHERE event_type = 'LoggedIn' GROUP BY user_id
