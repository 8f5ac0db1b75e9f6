-- Per source file: rows, rows without municipality, marker cells and missing early cells
-- (reference for emission_sentinel_profile).
WITH cells AS (
    UNPIVOT (SELECT row_number() OVER () AS rid, * FROM emission_rows)
    ON COLUMNS('^ano_[0-9]{4}$') INTO NAME ano VALUE cell
), per_row AS (
    SELECT e.rid, any_value(e.arquivo) AS arquivo, any_value(e.municipio) AS municipio,
           count(*) FILTER (WHERE regexp_replace(cell, '^\s+|\s+$', '', 'g') = 'dados_nao_captados') AS marcadores
    FROM cells e GROUP BY e.rid
), base AS (
    SELECT row_number() OVER () AS rid, arquivo, municipio,
           (CASE WHEN ano_1970 IS NULL OR regexp_replace(ano_1970, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END
          + CASE WHEN ano_1971 IS NULL OR regexp_replace(ano_1971, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END
          + CASE WHEN ano_1972 IS NULL OR regexp_replace(ano_1972, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END
          + CASE WHEN ano_1973 IS NULL OR regexp_replace(ano_1973, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END)
           AS ausentes
    FROM emission_rows
)
SELECT b.arquivo,
       count(*) AS linhas,
       count(*) FILTER (WHERE b.municipio IS NULL OR regexp_replace(b.municipio, '^\s+|\s+$', '', 'g') = '')
           AS sem_municipio,
       CAST(coalesce(sum(p.marcadores), 0) AS BIGINT) AS celulas_nao_captadas,
       count(*) FILTER (WHERE p.marcadores > 0) AS linhas_com_marcador,
       CAST(sum(b.ausentes) AS BIGINT) AS ausentes_1970_1973
FROM base b LEFT JOIN per_row p USING (rid)
GROUP BY b.arquivo
