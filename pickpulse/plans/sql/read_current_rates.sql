-- Latest rate per worker: greatest time, ties to the greatest rate.
SELECT user_id, arg_max(pick_rate, (time_stamp, pick_rate)) AS pick_rate
FROM rate_log WHERE user_id IS NOT NULL GROUP BY user_id
