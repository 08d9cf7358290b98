WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, tmp, rnk::INTEGER AS rnk FROM (
  SELECT id, tmp, row_number() OVER (PARTITION BY id ORDER BY tmp DESC) AS rnk
  FROM r WHERE tmp IS NOT NULL AND NOT isnan(tmp))
WHERE rnk <= 2
