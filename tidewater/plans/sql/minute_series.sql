WITH r AS (SELECT * FROM readings WHERE ts < 100000000000 AND NOT isnan(tmp) QUALIFY row_number() OVER (PARTITION BY seq) = 1),
m AS (SELECT id, ts - ts % 60 AS start, count(*) AS n, avg(tmp) AS avg_tmp FROM r GROUP BY ALL),
f AS (SELECT *, lead(start) OVER (PARTITION BY id ORDER BY start) AS following FROM m),
steps AS (SELECT unnest(range(0, 601, 60)) AS away)
SELECT id, start + away AS minute, CASE WHEN away = 0 THEN n ELSE 0 END AS ct, avg_tmp
FROM f, steps WHERE away = 0 OR start + away < following
