-- Codes per multiplicity among lines whose first field is a 7-digit code (reference for crop_block_duplicates).
WITH c AS (
    SELECT regexp_extract(ltrim(texto, chr(65279)), '^(?:"([0-9]{7})"|([0-9]{7}))(?:;|$)', 1) AS q,
           regexp_extract(ltrim(texto, chr(65279)), '^(?:"([0-9]{7})"|([0-9]{7}))(?:;|$)', 2) AS u
    FROM crop_report_lines
), k AS (
    SELECT coalesce(nullif(q, ''), nullif(u, '')) AS codigo, count(*) AS n
    FROM c WHERE q <> '' OR u <> '' GROUP BY 1
)
SELECT n AS multiplicidade, count(*) AS codigos, count(*) * (n - 1) AS linhas_excedentes FROM k GROUP BY n
