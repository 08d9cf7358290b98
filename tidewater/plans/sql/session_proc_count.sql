WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
g AS (SELECT id, epoch_us(arrived_at) AS us, CASE WHEN epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY id ORDER BY epoch_us(arrived_at)) <= 5000000 THEN 0 ELSE 1 END AS new FROM r),
s AS (SELECT id, us, sum(new) OVER (PARTITION BY id ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end, count(*) AS ct
FROM s GROUP BY id, sid
