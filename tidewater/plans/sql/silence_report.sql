WITH r AS (SELECT DISTINCT id, ts FROM readings WHERE ts < 100000000000),
n AS (SELECT id, ts AS silent_from, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS silent_to FROM r)
SELECT *, coalesce(silent_to, (SELECT max(ts) FROM r)) - silent_from AS seconds FROM n
WHERE coalesce(silent_to, (SELECT max(ts) FROM r)) - silent_from > 5
