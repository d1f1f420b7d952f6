-- Space-separated tokens of every line with 0-based positions.
WITH t AS (
  SELECT line_id, regexp_replace(line, ' +$', '') AS s, line FROM text_lines
), parts AS (
  SELECT line_id, string_split(s, ' ') AS toks FROM t WHERE NOT (s = '' AND line <> '')
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM parts, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i)
