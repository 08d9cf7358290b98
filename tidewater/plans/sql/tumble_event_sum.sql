WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, (ts // 5) * 5 AS window_start, (ts // 5) * 5 + 5 AS window_end,
       arg_min(ts, seq) AS ts, sum(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) AS sum_tmp
FROM r GROUP BY id, window_start, window_end
