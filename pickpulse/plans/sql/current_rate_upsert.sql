-- The rate log applied as upserts keyed by worker.
SELECT user_id, arg_max(pick_rate, (time_stamp, pick_rate)) AS pick_rate, max(time_stamp) AS time_stamp
FROM rate_log WHERE user_id IS NOT NULL GROUP BY user_id
