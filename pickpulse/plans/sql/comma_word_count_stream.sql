-- Occurrences of each comma-separated token over all note lines.
WITH t AS (
  SELECT regexp_replace(line, ',+$', '') AS s, line FROM text_lines
), w AS (
  SELECT unnest(string_split(s, ',')) AS word FROM t WHERE NOT (s = '' AND line <> '')
)
SELECT word, count(*) AS count FROM w GROUP BY word
