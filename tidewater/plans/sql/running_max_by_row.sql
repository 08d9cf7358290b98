WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
h AS (SELECT seq, id, max(CASE WHEN tmp IS NOT NULL AND NOT isnan(tmp)
                           THEN {'t': tmp, 'n': -seq, 'ts': ts} END) OVER w AS holder FROM r
      WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, id, -holder.n AS max_seq, holder.ts AS ts, holder.t AS tmp FROM h
