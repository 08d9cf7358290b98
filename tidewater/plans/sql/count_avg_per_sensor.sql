SELECT id, count(*) AS ct, avg(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS avg_tmp
FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
GROUP BY id
