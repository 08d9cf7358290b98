WITH l AS (SELECT * FROM text_lines WHERE line IS NOT NULL QUALIFY row_number() OVER (PARTITION BY line_id) = 1), s AS (SELECT *, regexp_replace(line, ' +$', '') AS t FROM l),
p AS (SELECT *, CASE WHEN t = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(t, ' ') END AS parts FROM s),
w AS (SELECT line_id, source, arrived_at, unnest(parts) AS word, (generate_subscripts(parts, 1) - 1)::INTEGER AS position FROM p),
c AS (SELECT word, count(*) AS ct FROM w WHERE starts_with(source, 'topic:') GROUP BY word)
SELECT word, ct FROM word_store WHERE word NOT IN (SELECT word FROM c)
UNION ALL SELECT word, ct FROM c
