WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT 'row' AS kind, seq, id, arrived_at::TIMESTAMP AS at FROM r
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, id,
       make_timestamp((epoch_us(arrived_at) // 1000) * 1000 + 5000000) AS at FROM r
