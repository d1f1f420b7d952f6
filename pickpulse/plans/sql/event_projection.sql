-- User and event type of every stored event.
SELECT user_id, event_type FROM archived_events
