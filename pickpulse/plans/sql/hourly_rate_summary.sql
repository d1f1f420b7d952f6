-- The rate history condensed to one row per worker and UTC hour; repeated ticks count once.
WITH ticks AS (
  SELECT DISTINCT user_id, time_stamp, pick_rate, coalesce(isfinite(pick_rate), false) AS ok
  FROM rate_log WHERE user_id IS NOT NULL
)
SELECT user_id, CAST(floor(time_stamp / 3600000) * 3600000 AS BIGINT) AS hour_start,
       count(*) AS ticks, count(*) FILTER (WHERE NOT ok) AS nonfinite_ticks,
       avg(pick_rate) FILTER (WHERE ok) AS avg_rate, min(pick_rate) FILTER (WHERE ok) AS min_rate,
       max(pick_rate) FILTER (WHERE ok) AS max_rate,
       max({'t': time_stamp, 'r': pick_rate}) FILTER (WHERE ok)['r'] AS last_rate
FROM ticks GROUP BY ALL
