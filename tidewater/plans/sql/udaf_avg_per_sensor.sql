WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, avg(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS avg_tmp FROM r GROUP BY id HAVING count(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) > 0
