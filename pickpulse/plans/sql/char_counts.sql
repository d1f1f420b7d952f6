-- Code-point counts over the distinct non-empty words occurring at least twice.
WITH t AS (
  SELECT regexp_replace(line, ' +$', '') AS s, line FROM text_lines
), w AS (
  SELECT unnest(string_split(s, ' ')) AS word FROM t WHERE NOT (s = '' AND line <> '')
), f AS (
  SELECT word FROM w GROUP BY word HAVING count(*) >= 2 AND word <> ''
)
SELECT ch AS char, count(*) AS count FROM (SELECT unnest(string_split(word, '')) AS ch FROM f) GROUP BY ch
