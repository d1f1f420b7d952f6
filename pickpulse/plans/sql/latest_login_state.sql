-- Login time the live job holds per worker: largest login of the latest login batch.
SELECT user_id, arg_max(time_stamp, (batch_id, time_stamp)) AS login_time, max(batch_id) AS login_batch
FROM archived_events WHERE event_type = 'LoggedIn' GROUP BY user_id
