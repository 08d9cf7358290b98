WITH f AS (SELECT * FROM sensor_feed WHERE topic = 'th-readings-json' AND value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_id) = 1),
o AS (SELECT msg_id, value::JSON AS j FROM f WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
x AS (SELECT msg_id, json_type(j, '$.id') AS id_type, json_extract_string(j, '$.id') AS id,
             json_type(j, '$.ts') AS ts_type, json_extract_string(j, '$.ts') AS ts_t,
             CASE WHEN json_exists(j, '$.temp') THEN json_type(j, '$.temp') ELSE json_type(j, '$.tmp') END AS t_type,
             CASE WHEN json_exists(j, '$.temp') THEN json_extract_string(j, '$.temp') ELSE json_extract_string(j, '$.tmp') END AS t_t
      FROM o),
c AS (SELECT msg_id, id, TRY_CAST(ts_t AS BIGINT) AS ts, TRY_CAST(t_t AS DOUBLE) AS tmp FROM x
      WHERE id_type = 'VARCHAR' AND id <> ''
        AND ((ts_type IN ('BIGINT', 'UBIGINT')) OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_t, '-?[0-9]+')))
        AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL
        AND ((t_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OR (t_type = 'VARCHAR' AND regexp_full_match(t_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))))
SELECT msg_id, id, ts, tmp FROM c
