WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, ts, tmp, CASE WHEN (tmp > 30 AND NOT isnan(tmp)) THEN 'high' ELSE 'low' END AS tag FROM r
