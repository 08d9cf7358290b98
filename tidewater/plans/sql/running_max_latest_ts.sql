WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, ts, max(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) OVER w AS max_tmp FROM r
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
