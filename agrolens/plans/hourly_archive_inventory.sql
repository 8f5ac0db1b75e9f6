-- Per year folder: valid archives, usability and the usable archive's member counts
-- (reference for hourly_archive_inventory).
WITH z AS (
    SELECT pasta_ano, caminho, bool_or(zip_valido) AS valido,
           count(DISTINCT membro) AS itens,
           count(DISTINCT CASE WHEN lower(membro) LIKE '%.csv' THEN membro END) AS arquivos_csv
    FROM hourly_archives GROUP BY pasta_ano, caminho
), y AS (
    SELECT pasta_ano, count(*) FILTER (WHERE valido) AS zips_validos,
           min(caminho) FILTER (WHERE valido) AS arquivo_zip,
           arg_min(itens, caminho) FILTER (WHERE valido) AS itens,
           arg_min(arquivos_csv, caminho) FILTER (WHERE valido) AS arquivos_csv
    FROM z GROUP BY pasta_ano
)
SELECT CAST(pasta_ano AS INTEGER) AS pasta_ano, zips_validos, zips_validos = 1 AS utilizavel,
       CASE WHEN zips_validos = 1 THEN arquivo_zip END AS arquivo_zip,
       CASE WHEN zips_validos = 1 THEN itens END AS itens,
       CASE WHEN zips_validos = 1 THEN arquivos_csv END AS arquivos_csv
FROM y
