WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
l AS (SELECT id, arg_max(tmp, seq) AS temp FROM r WHERE tmp IS NOT NULL GROUP BY id)
SELECT id, temp FROM temp_store WHERE id NOT IN (SELECT id FROM l)
UNION ALL
SELECT id, temp FROM l
