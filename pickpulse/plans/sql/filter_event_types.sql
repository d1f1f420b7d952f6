-- Stored picks and logouts (exact type match).
SELECT time_stamp, user_id, event_type, batch_id, session_id, item, order_id, quantity
FROM archived_events WHERE event_type IN ('PickConfirm', 'LoggedOut')
