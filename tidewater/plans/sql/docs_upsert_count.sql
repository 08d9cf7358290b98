WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, ts, count(*) AS ct FROM r WHERE ts IS NOT NULL GROUP BY id, ts
