WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
s AS (SELECT id, valid_from, max_by(struct_pack(c := change_id, s := site, m := max_tmp), change_id) AS v
      FROM sensor_settings WHERE valid_from IS NOT NULL GROUP BY id, valid_from),
j AS (SELECT seq, r.id, ts, tmp, v FROM r ASOF LEFT JOIN s
      ON r.id = s.id AND CASE WHEN ts < 100000000000 THEN ts END >= s.valid_from)
SELECT seq, id, ts, tmp, v.c AS change_id, v.s AS site, v.m AS max_tmp,
       CASE WHEN NOT isnan(tmp) AND NOT isnan(v.m) THEN tmp > v.m END AS over_limit
FROM j
