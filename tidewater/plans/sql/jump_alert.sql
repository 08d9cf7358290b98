WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
k AS (SELECT seq, id, tmp, lag(tmp) OVER (PARTITION BY id ORDER BY seq) AS prev_tmp
      FROM r WHERE tmp IS NOT NULL AND NOT isnan(tmp))
SELECT seq, id, prev_tmp, tmp FROM k WHERE abs(prev_tmp - tmp) > 10
