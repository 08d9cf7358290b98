WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, make_timestamp((epoch_us(arrived_at) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrived_at) // 5000000) * 5000000 + 5000000) AS window_end, count(*) AS ct
FROM r GROUP BY ALL
