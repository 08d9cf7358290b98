WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, count(*) AS ct FROM r GROUP BY id
