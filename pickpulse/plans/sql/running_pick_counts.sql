-- Running pick total per worker at each batch that brings picks.
WITH b AS (
  SELECT user_id, batch_id, count(*) AS n FROM archived_events
  WHERE event_type = 'PickConfirm' GROUP BY user_id, batch_id
)
SELECT user_id, batch_id, CAST(sum(n) OVER (PARTITION BY user_id ORDER BY batch_id) AS BIGINT) AS running_count FROM b
