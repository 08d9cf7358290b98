WITH f AS (SELECT * FROM sensor_feed WHERE topic = 'th-readings' AND value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_id) = 1),
s AS (SELECT msg_id, value, regexp_replace(value, ',+$', '') AS t FROM f),
p AS (SELECT msg_id, CASE WHEN t = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS parts FROM s)
SELECT msg_id, parts[1] AS id, parts[2] AS ts, parts[3] AS tmp FROM p WHERE len(parts) >= 3
