WITH l AS (SELECT * FROM text_lines WHERE line IS NOT NULL QUALIFY row_number() OVER (PARTITION BY line_id) = 1), s AS (SELECT *, regexp_replace(line, ' +$', '') AS t FROM l),
p AS (SELECT *, CASE WHEN t = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(t, ' ') END AS parts FROM s),
w AS (SELECT line_id, source, arrived_at, unnest(parts) AS word, (generate_subscripts(parts, 1) - 1)::INTEGER AS position FROM p),
k AS (SELECT word, line_id, position, row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS k FROM w WHERE starts_with(source, 'topic:'))
SELECT word, line_id, position, least(k, 5) AS ct FROM k WHERE k % 2 = 0
