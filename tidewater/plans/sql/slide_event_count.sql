WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT id, ts, unnest(range((ts // 2) * 2 - 4, (ts // 2) * 2 + 1, 2)) AS s FROM r)
SELECT id, s AS window_start, s + 5 AS window_end, count(*) AS ct FROM p WHERE s + 5 > ts GROUP BY ALL
