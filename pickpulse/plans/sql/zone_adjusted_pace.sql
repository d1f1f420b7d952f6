WITH picks AS (
  SELECT DISTINCT * FROM archived_events WHERE event_type = 'PickConfirm'
), timed AS (
  SELECT user_id, from_warehouse, from_location_zone,
         time_stamp - lag(time_stamp) OVER (PARTITION BY user_id, session_id
           ORDER BY time_stamp, from_warehouse NULLS FIRST, from_location_zone NULLS FIRST) AS ms
  FROM picks
), counted AS (
  SELECT *, avg(ms) OVER (PARTITION BY from_warehouse, from_location_zone) AS standard FROM timed WHERE ms <= 600000
)
SELECT user_id, count(*) AS picks, CAST(sum(ms) AS BIGINT) AS actual_ms, sum(standard) AS expected_ms,
       CASE WHEN sum(ms) > 0 THEN sum(standard) / sum(ms) END AS pace
FROM counted GROUP BY user_id
