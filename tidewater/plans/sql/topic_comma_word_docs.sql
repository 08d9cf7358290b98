WITH l AS (SELECT * FROM text_lines WHERE line IS NOT NULL QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
s AS (SELECT *, regexp_replace(line, ',+$', '') AS t FROM l WHERE starts_with(source, 'topic:')),
p AS (SELECT *, CASE WHEN t = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS parts FROM s)
SELECT word, count(*) AS ct FROM (SELECT unnest(parts) AS word FROM p) GROUP BY word
