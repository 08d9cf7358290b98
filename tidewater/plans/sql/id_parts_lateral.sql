WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
s AS (SELECT *, regexp_replace(id, '_+$', '') AS t FROM r),
p AS (SELECT seq, id, ts, tmp, CASE WHEN t = '' AND id <> '' THEN []::VARCHAR[] ELSE string_split(t, '_') END AS parts FROM s)
SELECT seq, id, ts, tmp, word, length(word)::INTEGER AS length FROM (SELECT seq, id, ts, tmp, unnest(parts) AS word FROM p)
