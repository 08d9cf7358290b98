WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, ts, tmp FROM r WHERE (tmp > 30 AND NOT isnan(tmp))
