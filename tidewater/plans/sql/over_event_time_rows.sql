WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, ts, count(*) OVER w AS ct, max(CASE WHEN isnan(tmp) THEN NULL ELSE tmp END) OVER w AS max_tmp FROM r
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
