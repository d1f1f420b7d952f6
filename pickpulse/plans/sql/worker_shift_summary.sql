-- Session length, picks, units and final rate of each worker at every logout.
WITH login_batches AS (
  SELECT user_id, batch_id AS lb, max(time_stamp) AS lv FROM archived_events
  WHERE event_type = 'LoggedIn' GROUP BY user_id, batch_id
), joined AS (
  SELECT * FROM (
    SELECT p.user_id, p.batch_id, p.time_stamp, coalesce(p.quantity, 0) AS quantity,
           (SELECT arg_max(l.lv, l.lb) FROM login_batches l
             WHERE l.user_id = p.user_id AND l.lb <= p.batch_id) AS login_time
    FROM archived_events p WHERE p.event_type = 'PickConfirm'
  ) WHERE login_time IS NOT NULL
), pick_cells AS (SELECT DISTINCT user_id, batch_id, login_time FROM joined), logouts AS (
  SELECT DISTINCT user_id, batch_id, time_stamp AS logout_time FROM archived_events WHERE event_type = 'LoggedOut'
), closed AS (
  SELECT o.*, (SELECT arg_max(l.lv, l.lb) FROM login_batches l
                WHERE l.user_id = o.user_id AND l.lb <= o.batch_id) AS login_time,
         (SELECT {'n': count(*), 'units': coalesce(sum(j.quantity), 0)} FROM joined j
           WHERE j.user_id = o.user_id AND j.batch_id <= o.batch_id
             AND j.time_stamp > (SELECT max(d.login_time) FROM pick_cells d
                                  WHERE d.user_id = j.user_id
                                    AND d.batch_id BETWEEN j.batch_id AND o.batch_id)) AS held
  FROM logouts o
  WHERE EXISTS (SELECT 1 FROM joined j WHERE j.user_id = o.user_id AND j.batch_id <= o.batch_id)
)
SELECT user_id, batch_id, logout_time, login_time, logout_time - login_time AS session_ms,
       held.n AS pick_count, CAST(held.units AS BIGINT) AS units,
       CASE WHEN held.n = 0 OR logout_time < login_time THEN CAST(0 AS DOUBLE)
            WHEN logout_time = login_time THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST(held.n AS DOUBLE) * 60000 / (logout_time - login_time) END AS session_rate
FROM closed
