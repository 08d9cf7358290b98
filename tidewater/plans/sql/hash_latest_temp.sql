WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, arg_max(tmp, seq) AS tmp FROM r WHERE tmp IS NOT NULL GROUP BY id
