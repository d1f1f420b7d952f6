-- Rate rows of workers absent from the logged-out list; null users kept.
SELECT r.* FROM rate_log r
WHERE r.user_id IS NULL
   OR r.user_id NOT IN (SELECT user_id FROM archived_events WHERE event_type = 'LoggedOut')
