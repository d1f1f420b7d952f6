-- Each worker's pick count since the start.
SELECT user_id, count(*) AS pick_count FROM archived_events
WHERE event_type = 'PickConfirm' GROUP BY user_id
