WITH r AS (SELECT * FROM readings WHERE ts < 100000000000 AND NOT isnan(tmp) QUALIFY row_number() OVER (PARTITION BY seq) = 1),
s AS (SELECT id, valid_from, max_by(struct_pack(m := max_tmp), change_id).m AS m
      FROM sensor_settings WHERE valid_from IS NOT NULL GROUP BY id, valid_from),
j AS (SELECT seq, r.id, ts, tmp, coalesce(NOT isnan(m) AND tmp > m, false) AS over
      FROM r ASOF LEFT JOIN s ON r.id = s.id AND ts >= s.valid_from),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq)
              - row_number() OVER (PARTITION BY id, over ORDER BY ts, seq) AS run FROM j)
SELECT id, arg_min(seq, (ts, seq)) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ct, max(tmp) AS peak_tmp
FROM k WHERE over GROUP BY id, run
