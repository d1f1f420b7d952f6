-- Token counts per ten-minute window sliding by two seconds over the lines' write time.
WITH t AS (
  SELECT written_at, regexp_replace(line, ' +$', '') AS s, line FROM text_lines
), w AS (
  SELECT epoch_us(written_at) AS us, unnest(string_split(s, ' ')) AS word
  FROM t WHERE NOT (s = '' AND line <> '')
), starts AS (
  SELECT word, (us // 2000000) * 2000000 - k * 2000000 AS start_us
  FROM w, range(0, 300) r(k)
)
SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + 600000000) AS window_end,
       word, count(*) AS count
FROM starts GROUP BY start_us, word
