-- Every active worker's live rate in every 15-second batch, idle batches included.
WITH params AS (SELECT max(batch_id) AS last_b FROM archived_events),
cell AS (
  SELECT user_id, batch_id,
         max(time_stamp) FILTER (WHERE event_type = 'LoggedIn') AS login,
         count(*) FILTER (WHERE event_type = 'PickConfirm') AS picks,
         count(*) FILTER (WHERE event_type = 'LoggedOut') AS logouts
  FROM archived_events WHERE event_type IN ('LoggedIn', 'PickConfirm', 'LoggedOut')
  GROUP BY user_id, batch_id
), st AS (
  SELECT *,
         sum(CASE WHEN logouts > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY batch_id) AS run,
         last_value(login IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY batch_id) AS login_time,
         lead(batch_id) OVER (PARTITION BY user_id ORDER BY batch_id) AS next_b
  FROM cell
), counted AS (
  SELECT *, CAST(sum(CASE WHEN logouts > 0 THEN 0 ELSE picks END)
                 OVER (PARTITION BY user_id, run ORDER BY batch_id) AS BIGINT) AS pick_count
  FROM st
), ticks AS (
  SELECT c.user_id, b.batch_id, c.pick_count, c.login_time
  FROM counted c, params,
       LATERAL (SELECT unnest(range(c.batch_id, coalesce(c.next_b, params.last_b + 1))) AS batch_id) b
  WHERE c.pick_count > 0 AND c.login_time IS NOT NULL
)
SELECT user_id || ':' || CAST(batch_id AS VARCHAR) AS uid,
       user_id, batch_id, pick_count, login_time,
       CASE WHEN (batch_id + 1) * 15000 = login_time THEN CAST('Infinity' AS DOUBLE)
            WHEN (batch_id + 1) * 15000 < login_time THEN CAST(0 AS DOUBLE)
            ELSE CAST(pick_count AS DOUBLE) * 60000 / ((batch_id + 1) * 15000 - login_time) END AS pick_rate,
       (batch_id + 1) * 15000 AS time_stamp
FROM ticks
