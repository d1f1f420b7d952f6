WITH once AS (
  SELECT DISTINCT * EXCLUDE (batch_id) FROM archived_events WHERE session_id IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER () AS id FROM once
), known AS (
  SELECT e.id, max_by(c.server_time - c.device_time, (c.device_time, c.check_id)) AS correction
  FROM numbered e JOIN device_clock_checks c
    ON c.user_id = e.user_id AND c.device_time <= e.time_stamp AND c.server_time IS NOT NULL
  GROUP BY e.id
), timed AS (
  SELECT e.user_id, e.session_id, e.event_type, e.time_stamp + coalesce(k.correction, 0) AS t
  FROM numbered e LEFT JOIN known k USING (id)
), bounds AS (
  SELECT user_id, session_id, min(t) FILTER (WHERE event_type = 'LoggedIn') AS login_time,
         max(t) FILTER (WHERE event_type = 'LoggedOut') AS logout_time
  FROM timed GROUP BY user_id, session_id
), counted AS (
  SELECT b.user_id, b.session_id, b.login_time, b.logout_time,
         count(*) FILTER (WHERE t.event_type = 'PickConfirm' AND t.t > b.login_time AND t.t <= b.logout_time) AS pick_count
  FROM bounds b JOIN timed t ON t.user_id = b.user_id AND t.session_id = b.session_id
  WHERE b.login_time IS NOT NULL AND b.logout_time IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, session_id, CAST(login_time AS BIGINT) AS login_time, CAST(logout_time AS BIGINT) AS logout_time, pick_count,
       CASE WHEN pick_count = 0 THEN CAST(0 AS DOUBLE)
            ELSE CAST(pick_count AS DOUBLE) * 60000 / (logout_time - login_time) END AS pick_rate
FROM counted
