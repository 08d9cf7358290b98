WITH lines AS (
  SELECT line_id, line FROM text_lines
  WHERE starts_with(source, 'landing/') AND line IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
trimmed AS (
  SELECT line_id, line, regexp_replace(line, ' +$', '') AS t FROM lines),
parts AS (
  SELECT line_id, unnest(string_split(t, ' ')) AS word FROM trimmed
  WHERE NOT (t = '' AND line <> ''))
SELECT word, count(*) AS ct FROM parts GROUP BY word
