-- Each active worker's live pick rate at the close of the archive's last batch.
WITH params AS (SELECT max(batch_id) AS b FROM archived_events),
cell AS (
  SELECT user_id, batch_id,
         max(time_stamp) FILTER (WHERE event_type = 'LoggedIn') AS login,
         count(*) FILTER (WHERE event_type = 'PickConfirm') AS picks,
         count(*) FILTER (WHERE event_type = 'LoggedOut') AS logouts
  FROM archived_events, params WHERE batch_id <= params.b GROUP BY user_id, batch_id
), marked AS (
  SELECT *, max(CASE WHEN logouts > 0 THEN batch_id END) OVER (PARTITION BY user_id) AS reset_at
  FROM cell
), state AS (
  SELECT user_id,
         CAST(coalesce(sum(picks) FILTER (WHERE reset_at IS NULL OR batch_id > reset_at), 0) AS BIGINT) AS pick_count,
         arg_max(login, batch_id) FILTER (WHERE login IS NOT NULL) AS login_time
  FROM marked GROUP BY user_id
)
SELECT user_id, pick_count, login_time,
       CASE WHEN (params.b + 1) * 15000 = login_time THEN CAST('Infinity' AS DOUBLE)
            WHEN (params.b + 1) * 15000 < login_time THEN CAST(0 AS DOUBLE)
            ELSE CAST(pick_count AS DOUBLE) * 60000 / ((params.b + 1) * 15000 - login_time) END AS pick_rate
FROM state, params WHERE pick_count > 0 AND login_time IS NOT NULL
