-- Earlier job's rate per worker at the close of the last batch, from login-pruned picks.
WITH params AS (SELECT max(batch_id) AS b FROM archived_events), login_batches AS (
  SELECT user_id, batch_id AS lb, max(time_stamp) AS lv FROM archived_events
  WHERE event_type = 'LoggedIn' GROUP BY user_id, batch_id
), joined AS (
  SELECT * FROM (
    SELECT p.user_id, p.batch_id, p.time_stamp, p.session_id, p.item, p.order_id, p.quantity,
           (SELECT arg_max(l.lv, l.lb) FROM login_batches l
             WHERE l.user_id = p.user_id AND l.lb <= p.batch_id) AS login_time
    FROM archived_events p WHERE p.event_type = 'PickConfirm'
  ) WHERE login_time IS NOT NULL
), pick_cells AS (SELECT DISTINCT user_id, batch_id, login_time FROM joined),
holders AS (SELECT DISTINCT user_id FROM joined),
kept AS (
  SELECT j.user_id, count(*) AS n FROM joined j, params
  WHERE j.time_stamp > (SELECT max(d.login_time) FROM pick_cells d
                         WHERE d.user_id = j.user_id AND d.batch_id BETWEEN j.batch_id AND params.b)
  GROUP BY j.user_id
), login AS (
  SELECT user_id, arg_max(lv, lb) AS login_time FROM login_batches GROUP BY user_id
)
SELECT h.user_id, CAST(coalesce(k.n, 0) AS BIGINT) AS pick_count, l.login_time,
       CASE WHEN coalesce(k.n, 0) = 0 THEN CAST(0 AS DOUBLE)
            WHEN (params.b + 1) * 15000 = l.login_time THEN CAST('Infinity' AS DOUBLE)
            WHEN (params.b + 1) * 15000 < l.login_time THEN CAST(0 AS DOUBLE)
            ELSE CAST(coalesce(k.n, 0) AS DOUBLE) * 60000 / ((params.b + 1) * 15000 - l.login_time) END AS pick_rate
FROM holders h JOIN login l USING (user_id) LEFT JOIN kept k USING (user_id), params
