WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
k AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM r)
SELECT seq, true AS is_add, id, k AS ct FROM k
UNION ALL
SELECT seq, false AS is_add, id, k - 1 AS ct FROM k WHERE k > 1
