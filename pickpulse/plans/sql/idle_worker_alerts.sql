-- Runs of 20 or more batches in which a logged-in worker's rate is below half a pick a minute.
WITH cell AS (
  SELECT user_id, batch_id, max(time_stamp) FILTER (WHERE event_type = 'LoggedIn') AS login,
         count(*) FILTER (WHERE event_type = 'PickConfirm') AS picks,
         count(*) FILTER (WHERE event_type = 'LoggedOut') AS logouts
  FROM archived_events GROUP BY user_id, batch_id
), marked AS (
  SELECT *, max(CASE WHEN logouts > 0 THEN batch_id END) OVER w AS out_batch,
         max(CASE WHEN login IS NOT NULL THEN batch_id END) OVER w AS in_batch,
         last_value(login IGNORE NULLS) OVER w AS login_time,
         coalesce(lead(batch_id) OVER (PARTITION BY user_id ORDER BY batch_id),
                  (SELECT max(batch_id) + 1 FROM archived_events)) AS next_batch
  FROM cell WINDOW w AS (PARTITION BY user_id ORDER BY batch_id)
), counted AS (
  SELECT *, sum(CASE WHEN logouts > 0 THEN 0 ELSE picks END)
              OVER (PARTITION BY user_id, out_batch ORDER BY batch_id) AS pick_count
  FROM marked
), ticks AS (
  SELECT user_id, unnest(range(batch_id, next_batch)) AS b, login_time, pick_count
  FROM counted WHERE pick_count > 0 AND in_batch > coalesce(out_batch, -1)
), rated AS (
  SELECT user_id, b, CASE WHEN (b + 1) * 15000 = login_time THEN CAST('Infinity' AS DOUBLE)
                          WHEN (b + 1) * 15000 < login_time THEN CAST(0 AS DOUBLE)
                          ELSE CAST(pick_count AS DOUBLE) * 60000 / ((b + 1) * 15000 - login_time) END AS rate
  FROM ticks
), runs AS (
  SELECT *, b - row_number() OVER (PARTITION BY user_id ORDER BY b) AS run FROM rated WHERE rate < 0.5
)
SELECT user_id, min(b) AS first_batch, max(b) AS last_batch, min(b) + 19 AS alert_batch,
       list(rate ORDER BY b)[20] AS alert_rate
FROM runs GROUP BY user_id, run HAVING count(*) >= 20
