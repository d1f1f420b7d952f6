-- Picks per worker in batches after their last logout batch.
WITH reset AS (
  SELECT user_id, max(batch_id) FILTER (WHERE event_type = 'LoggedOut') AS reset_at
  FROM archived_events GROUP BY user_id
)
SELECT e.user_id, count(*) AS pick_count
FROM archived_events e JOIN reset r USING (user_id)
WHERE e.event_type = 'PickConfirm' AND (r.reset_at IS NULL OR e.batch_id > r.reset_at)
GROUP BY e.user_id
