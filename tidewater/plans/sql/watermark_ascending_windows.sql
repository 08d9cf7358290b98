WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1), m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT id, (ts // 5) * 5 AS window_start, (ts // 5) * 5 + 5 AS window_end, count(*) AS ct
FROM m WHERE mx IS NULL OR mx < (ts // 5) * 5 + 5 GROUP BY ALL
