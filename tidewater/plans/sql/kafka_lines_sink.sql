WITH l AS (SELECT * FROM text_lines WHERE line IS NOT NULL QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT line AS value FROM l WHERE starts_with(source, 'landing/')
