WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, CASE WHEN isnan(tmp) THEN NULL ELSE tmp END AS tmp FROM r WHERE id = 'th_1001'
