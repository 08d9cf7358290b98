WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CASE WHEN (tmp > 30 AND NOT isnan(tmp)) THEN 'main' ELSE 'side' END AS output, id,
       CASE WHEN (tmp > 30 AND NOT isnan(tmp)) THEN ts END AS ts, CASE WHEN (tmp > 30 AND NOT isnan(tmp)) THEN tmp END AS tmp
FROM r
