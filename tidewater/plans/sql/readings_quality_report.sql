WITH d AS (SELECT id, seq, count(*) AS copies, any_value(ts) AS ts, any_value(tmp) AS tmp,
                  any_value(epoch_us(arrived_at)) // 1000000 AS arr FROM readings GROUP BY id, seq)
SELECT id, sum(copies)::BIGINT AS rows, count(*) AS readings, (sum(copies) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE ts >= 100000000000) AS ms_ts,
       count(*) FILTER (WHERE tmp IS NULL) AS null_tmp,
       count(*) FILTER (WHERE isnan(tmp)) AS nan_tmp,
       count(*) FILTER (WHERE ts IS NOT NULL AND ts < 100000000000 AND ts < arr - 60) AS late,
       count(*) FILTER (WHERE ts > arr) AS ahead
FROM d GROUP BY id
