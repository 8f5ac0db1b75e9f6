-- Members of usable years that have no header or no rain column (reference for hourly_ingest_errors).
WITH z AS (
    SELECT pasta_ano, caminho, bool_or(zip_valido) AS valido FROM hourly_archives GROUP BY pasta_ano, caminho
), usable AS (
    SELECT pasta_ano, min(caminho) FILTER (WHERE valido) AS caminho
    FROM z GROUP BY pasta_ano HAVING count(*) FILTER (WHERE valido) = 1
), used AS (
    SELECT DISTINCT a.pasta_ano AS ano, a.caminho, a.membro
    FROM hourly_archives a JOIN usable u ON a.pasta_ano = u.pasta_ano AND a.caminho = u.caminho
    WHERE lower(a.membro) LIKE '%.csv'
), slugged AS (
    SELECT caminho, membro, linha, texto,
           trim(regexp_replace(lower(strip_accents(texto)), '[^a-z0-9]+', '_', 'g'), '_') AS slug
    FROM hourly_lines WHERE linha <= 20
), hdr AS (
    SELECT caminho, membro, arg_min(texto, linha) AS cabecalho, min(linha) AS linha_cabecalho
    FROM slugged
    WHERE lower(trim(texto)) LIKE 'data;%' AND slug LIKE '%precipitacao%'
    GROUP BY caminho, membro
), uf AS (
    SELECT s.caminho, s.membro, arg_max(trim(substr(s.texto, instr(s.texto, ';') + 1)), s.linha) AS uf
    FROM slugged s JOIN hdr h USING (caminho, membro)
    WHERE s.linha < h.linha_cabecalho AND s.texto LIKE '%;%'
      AND trim(regexp_replace(lower(strip_accents(split_part(s.texto, ';', 1))), '[^a-z0-9]+', '_', 'g'), '_') = 'uf'
    GROUP BY s.caminho, s.membro
), rain AS (
    SELECT h.caminho, h.membro,
           len(list_filter(string_split(regexp_replace(h.cabecalho, '(;\s*)+$', ''), ';'),
                           lambda c: trim(regexp_replace(lower(strip_accents(c)), '[^a-z0-9]+', '_', 'g'), '_')
                                     LIKE '%precipitacao%')) > 0 AS tem_chuva
    FROM hdr h
)
SELECT CAST(u.ano AS INTEGER) AS ano, u.caminho, u.membro,
       CASE WHEN h.linha_cabecalho IS NULL THEN 'sem_cabecalho' ELSE 'sem_coluna_precipitacao' END AS erro
FROM used u
LEFT JOIN hdr h USING (caminho, membro)
LEFT JOIN rain r USING (caminho, membro)
LEFT JOIN uf f USING (caminho, membro)
WHERE h.linha_cabecalho IS NULL
   OR (NOT r.tem_chuva AND coalesce(f.uf IN ('DF', 'GO', 'MT', 'MS', 'PR', 'SC', 'RS'), false))
