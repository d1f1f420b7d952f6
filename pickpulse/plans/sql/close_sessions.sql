-- Each logout with the earlier job's pick count and login time in its batch.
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
), pick_cells AS (SELECT DISTINCT user_id, batch_id, login_time FROM joined), closed AS (
  SELECT o.user_id, o.batch_id, o.time_stamp AS logout_time,
         (SELECT count(*) FROM joined j
           WHERE j.user_id = o.user_id AND j.batch_id <= o.batch_id
             AND j.time_stamp > (SELECT max(d.login_time) FROM pick_cells d
                                  WHERE d.user_id = j.user_id
                                    AND d.batch_id BETWEEN j.batch_id AND o.batch_id)) AS pick_count,
         (SELECT arg_max(l.lv, l.lb) FROM login_batches l
           WHERE l.user_id = o.user_id AND l.lb <= o.batch_id) AS login_time
  FROM archived_events o
  WHERE o.event_type = 'LoggedOut'
    AND EXISTS (SELECT 1 FROM joined j WHERE j.user_id = o.user_id AND j.batch_id <= o.batch_id)
)
SELECT user_id, batch_id, logout_time, pick_count, login_time FROM closed
