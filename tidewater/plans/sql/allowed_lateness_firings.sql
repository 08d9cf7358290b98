WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND ts < 100000000000 QUALIFY row_number() OVER (PARTITION BY seq) = 1), m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
a AS (SELECT seq, id, ts, (ts // 5) * 5 AS ws, (ts // 5) * 5 + 5 AS we, mx - 2 AS wm_before,
             greatest(coalesce(mx, ts), ts) - 2 AS wm_after FROM m),
acc AS (SELECT * FROM a WHERE wm_before IS NULL OR we + 2 > wm_before),
win AS (SELECT id, ws, we, min(seq) AS first_seq FROM acc GROUP BY ALL),
reach AS (SELECT win.id, win.ws, win.we, win.first_seq,
                 (SELECT min(a.seq) FROM a WHERE a.wm_after >= win.we) AS reach_seq FROM win),
fire AS (SELECT id, ws, we, CASE WHEN reach_seq IS NULL THEN NULL ELSE greatest(reach_seq, first_seq) END AS fire_seq FROM reach),
k AS (SELECT acc.id, acc.ws, acc.we, acc.seq, fire.fire_seq,
             row_number() OVER (PARTITION BY acc.id, acc.ws ORDER BY acc.seq) AS k
      FROM acc JOIN fire ON acc.id = fire.id AND acc.ws = fire.ws),
firstfire AS (SELECT id, ws, we, fire_seq, count(*) FILTER (WHERE fire_seq IS NULL OR seq <= fire_seq) AS ct FROM k GROUP BY ALL)
SELECT id, ws AS window_start, we AS window_end, ct, 1 AS firing_no, fire_seq AS trigger_seq FROM firstfire
UNION ALL
SELECT k.id, k.ws, k.we, k.k AS ct, (k.k - f.ct + 1)::INTEGER AS firing_no, k.seq AS trigger_seq
FROM k JOIN firstfire f ON k.id = f.id AND k.ws = f.ws
WHERE k.fire_seq IS NOT NULL AND k.seq > k.fire_seq
