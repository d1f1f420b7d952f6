-- Sessions without exactly one login and logout, or with misplaced or misspelt events.
WITH e AS (SELECT DISTINCT * FROM archived_events WHERE session_id IS NOT NULL), s AS (
  SELECT *, min(CASE WHEN event_type = 'LoggedIn' THEN time_stamp END) OVER w AS login_time,
         max(CASE WHEN event_type = 'LoggedOut' THEN time_stamp END) OVER w AS logout_time
  FROM e WINDOW w AS (PARTITION BY user_id, session_id)
), r AS (
  SELECT user_id, session_id, count(*) FILTER (WHERE event_type = 'LoggedIn') AS logins,
         count(*) FILTER (WHERE event_type = 'LoggedOut') AS logouts,
         count(*) FILTER (WHERE event_type = 'PickConfirm') AS picks,
         any_value(login_time) AS login_time, any_value(logout_time) AS logout_time,
         count(*) FILTER (WHERE event_type = 'PickConfirm' AND time_stamp < login_time) AS early_picks,
         count(*) FILTER (WHERE event_type = 'PickConfirm' AND time_stamp > logout_time) AS stray_picks,
         count(*) FILTER (WHERE event_type NOT IN ('LoggedIn', 'PickConfirm', 'LoggedOut')
                            AND regexp_full_match(event_type, ' *(?i:loggedin|pickconfirm|loggedout) *')) AS misspelt_events
  FROM s GROUP BY user_id, session_id
)
SELECT * FROM r WHERE logins <> 1 OR logouts <> 1 OR early_picks > 0 OR stray_picks > 0 OR misspelt_events > 0
