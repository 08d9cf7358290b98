WITH f AS (SELECT * FROM sensor_feed WHERE topic = 'th-readings' QUALIFY row_number() OVER (PARTITION BY msg_id) = 1),
s AS (SELECT msg_id, value, regexp_replace(value, ',+$', '') AS t FROM f WHERE value IS NOT NULL),
p AS (SELECT msg_id, CASE WHEN t = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS parts FROM s),
q AS (SELECT msg_id, len(parts) AS n,
             trim(parts[1], ' ' || chr(9) || chr(13)) AS id,
             trim(parts[2], ' ' || chr(9) || chr(13)) AS ts_t,
             trim(parts[3], ' ' || chr(9) || chr(13)) AS tmp_t FROM p),
c AS (SELECT msg_id, id, TRY_CAST(ts_t AS BIGINT) AS ts,
             CASE WHEN tmp_t = 'NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(tmp_t AS DOUBLE) END AS tmp
      FROM q
      WHERE n >= 3 AND id <> '' AND regexp_full_match(ts_t, '-?[0-9]+') AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL
        AND (tmp_t = 'NaN' OR regexp_full_match(tmp_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
SELECT msg_id, id, ts, tmp FROM c
