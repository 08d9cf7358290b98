WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT id, epoch_us(arrived_at) AS us, unnest(range((epoch_us(arrived_at) // 2000000) * 2000000 - 4000000, (epoch_us(arrived_at) // 2000000) * 2000000 + 1, 2000000)) AS s FROM r)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end, count(*) AS ct
FROM p WHERE s + 6000000 > us GROUP BY ALL
