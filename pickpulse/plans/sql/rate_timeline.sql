WITH numbered AS (
  SELECT *, row_number() OVER log AS position,
         last_value(CASE WHEN event_type = 'LoggedIn' THEN time_stamp END IGNORE NULLS) OVER log AS login_time,
         count(*) FILTER (WHERE event_type = 'PickConfirm') OVER log AS picks
  FROM archived_events
  WINDOW log AS (PARTITION BY user_id ORDER BY time_stamp NULLS FIRST, event_type NULLS FIRST, session_id NULLS FIRST,
                 item NULLS FIRST, order_id NULLS FIRST, quantity NULLS FIRST ROWS UNBOUNDED PRECEDING)
), counted AS (
  SELECT *, picks - coalesce(max(CASE WHEN event_type = 'LoggedOut' THEN picks END)
                             OVER (PARTITION BY user_id ORDER BY position ROWS UNBOUNDED PRECEDING), 0) AS pick_count
  FROM numbered
)
SELECT user_id, position, time_stamp, event_type, session_id, item, order_id, quantity, login_time,
       CAST(pick_count AS BIGINT) AS pick_count,
       CASE WHEN login_time IS NULL OR pick_count = 0 THEN NULL
            WHEN time_stamp = login_time THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST(pick_count AS DOUBLE) * 60000 / (time_stamp - login_time) END AS pick_rate
FROM counted
