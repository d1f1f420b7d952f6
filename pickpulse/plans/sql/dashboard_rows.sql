-- Rate rows without their id.
SELECT user_id, pick_rate, time_stamp FROM rate_log
