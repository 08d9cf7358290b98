WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, (ts // 3600) * 3600 AS hour_start, count(*) AS ct, count(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS n_tmp,
       min(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS min_tmp, max(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS max_tmp, avg(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS avg_tmp
FROM r GROUP BY id, hour_start
