WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, count(*) OVER w AS ct, sum(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) OVER w AS sum_tmp FROM r
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
