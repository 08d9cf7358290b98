WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1),
g AS (SELECT id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS new FROM r),
s AS (SELECT id, ts, sum(new) OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, min(ts) AS session_start, max(ts) + 5 AS session_end, count(*) AS ct FROM s GROUP BY id, sid
