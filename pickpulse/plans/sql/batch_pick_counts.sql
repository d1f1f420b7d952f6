-- Picks per worker in each arrival batch.
SELECT batch_id, user_id, count(*) AS pick_count
FROM archived_events WHERE event_type = 'PickConfirm' GROUP BY batch_id, user_id
