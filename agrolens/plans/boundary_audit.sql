-- Per state: rows, distinct and repeated codes, null and empty geometries (reference for boundary_audit).
WITH b AS (
    SELECT regexp_replace(SIGLA_UF, '^\s+|\s+$', '', 'g') AS uf,
           regexp_replace(CD_MUN, '^\s+|\s+$', '', 'g') AS codigo,
           geometry IS NULL AS nula,
           geometry IS NOT NULL
               AND NOT coalesce(len(list_filter(geometry, lambda p: len(list_filter(p, lambda r: len(r) >= 4)) > 0)) > 0, false)
               AS vazia
    FROM municipal_boundaries
), c AS (
    SELECT uf, codigo, count(*) AS n, count(*) FILTER (WHERE nula) AS nulas, count(*) FILTER (WHERE vazia) AS vazias
    FROM b GROUP BY uf, codigo
)
SELECT uf, CAST(sum(n) AS BIGINT) AS linhas, count(codigo) AS codigos,
       count(*) FILTER (WHERE n > 1) AS codigos_repetidos,
       CAST(sum(nulas) AS BIGINT) AS geometria_nula, CAST(sum(vazias) AS BIGINT) AS geometria_vazia
FROM c GROUP BY uf
