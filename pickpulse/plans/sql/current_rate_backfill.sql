-- Each worker's live rate at their latest rated batch (kept after logout).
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
  SELECT *, sum(CASE WHEN logouts > 0 THEN 0 ELSE picks END)
                 OVER (PARTITION BY user_id, run ORDER BY batch_id) AS pick_count
  FROM st
), spans AS (
  SELECT user_id, pick_count, login_time, coalesce(next_b - 1, params.last_b) AS end_b
  FROM counted, params WHERE pick_count > 0 AND login_time IS NOT NULL
), last_span AS (
  SELECT user_id, arg_max(pick_count, end_b) AS pick_count, arg_max(login_time, end_b) AS login_time,
         max(end_b) AS end_b
  FROM spans GROUP BY user_id
)
SELECT user_id,
       CASE WHEN (end_b + 1) * 15000 = login_time THEN CAST('Infinity' AS DOUBLE)
            WHEN (end_b + 1) * 15000 < login_time THEN CAST(0 AS DOUBLE)
            ELSE CAST(pick_count AS DOUBLE) * 60000 / ((end_b + 1) * 15000 - login_time) END AS pick_rate,
       (end_b + 1) * 15000 AS time_stamp
FROM last_span
