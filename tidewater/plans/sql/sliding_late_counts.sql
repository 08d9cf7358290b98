WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1), m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
p AS (SELECT id, ts, mx, unnest(range((ts // 5) * 5 - 25, (ts // 5) * 5 + 1, 5)) AS s FROM m)
SELECT id, s AS window_start, s + 30 AS window_end, count(*) AS ct
FROM p WHERE s + 30 > ts AND (mx IS NULL OR mx - 2 < s + 30 + 2) GROUP BY ALL
