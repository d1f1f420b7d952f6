-- Joined picks strictly later than their login time.
WITH login_batches AS (
  SELECT user_id, batch_id AS lb, max(time_stamp) AS lv FROM archived_events
  WHERE event_type = 'LoggedIn' GROUP BY user_id, batch_id
), joined AS (
  SELECT * FROM (
    SELECT p.user_id, p.batch_id, p.time_stamp, p.session_id, p.item, p.order_id, p.quantity,
           (SELECT arg_max(l.lv, l.lb) FROM login_batches l
             WHERE l.user_id = p.user_id AND l.lb <= p.batch_id) AS login_time
    FROM archived_events p WHERE p.event_type = 'PickConfirm'
  ) WHERE login_time IS NOT NULL
), pick_cells AS (SELECT DISTINCT user_id, batch_id, login_time FROM joined)
SELECT user_id, batch_id, time_stamp, session_id, item, order_id, quantity, login_time FROM joined
WHERE time_stamp > login_time
