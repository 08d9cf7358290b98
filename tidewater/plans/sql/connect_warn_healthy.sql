WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, CASE WHEN (tmp > 30 AND NOT isnan(tmp)) THEN tmp END AS tmp,
       CASE WHEN (tmp > 30 AND NOT isnan(tmp)) THEN 'warn' ELSE 'healthy' END AS status
FROM r
