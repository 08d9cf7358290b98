WITH l AS (SELECT * FROM text_lines WHERE line IS NOT NULL QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
w AS (SELECT date_trunc('hour', arrived_at) AS hour,
             unnest(regexp_extract_all(lower(nfc_normalize(line)), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM l),
c AS (SELECT hour, word, count(*) AS ct FROM w GROUP BY ALL)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY ct DESC, word) AS rank, word, ct FROM c QUALIFY rank <= 10
