-- Late events (over a minute) per batch and worker, those that a wrong clock explains, and the
-- worker's rate with and without them.
WITH e AS (
  SELECT row_number() OVER () AS id, user_id, batch_id, time_stamp, event_type,
         batch_id * 15000 - time_stamp AS lag FROM archived_events
), skews AS (
  SELECT e.id, arg_max(c.device_time - c.server_time, {'t': c.device_time, 'i': c.check_id}) AS skew
  FROM e JOIN device_clock_checks c ON c.user_id = e.user_id AND c.device_time <= e.time_stamp
  WHERE e.lag > 60000 AND c.server_time IS NOT NULL GROUP BY e.id
), late AS (
  SELECT batch_id, user_id, count(*) AS late_events,
         count(*) FILTER (WHERE event_type = 'PickConfirm') AS late_picks,
         count(*) FILTER (WHERE lag + coalesce(skew, 0) <= 60000) AS skewed_events, max(lag) AS max_lag_ms
  FROM e LEFT JOIN skews USING (id) WHERE lag > 60000 GROUP BY batch_id, user_id
), seen AS (  -- the events each rate is made of: all up to the batch, or all but its late ones
  SELECT l.batch_id AS at_batch, l.user_id, w.without, e.batch_id, e.time_stamp, e.event_type
  FROM late l CROSS JOIN (VALUES (false), (true)) w(without)
  JOIN e ON e.user_id = l.user_id AND e.batch_id <= l.batch_id
        AND NOT (w.without AND e.batch_id = l.batch_id AND e.lag > 60000)
), marks AS (
  SELECT *, max(CASE WHEN event_type = 'LoggedOut' THEN batch_id END) OVER (PARTITION BY at_batch, user_id, without) AS out_batch
  FROM seen
), states AS (
  SELECT at_batch, user_id, without,
         max({'b': batch_id, 't': time_stamp}) FILTER (WHERE event_type = 'LoggedIn')['t'] AS login_time,
         count(*) FILTER (WHERE event_type = 'PickConfirm' AND batch_id > coalesce(out_batch, -1)) AS n
  FROM marks GROUP BY ALL
), rates AS (
  SELECT *, CASE WHEN n = 0 OR login_time IS NULL THEN NULL
                 WHEN (at_batch + 1) * 15000 = login_time THEN CAST('Infinity' AS DOUBLE)
                 WHEN (at_batch + 1) * 15000 < login_time THEN CAST(0 AS DOUBLE)
                 ELSE CAST(n AS DOUBLE) * 60000 / ((at_batch + 1) * 15000 - login_time) END AS rate
  FROM states
)
SELECT l.*, a.rate AS pick_rate, w.rate AS rate_without
FROM late l
LEFT JOIN rates a ON a.at_batch = l.batch_id AND a.user_id = l.user_id AND NOT a.without
LEFT JOIN rates w ON w.at_batch = l.batch_id AND w.user_id = l.user_id AND w.without
