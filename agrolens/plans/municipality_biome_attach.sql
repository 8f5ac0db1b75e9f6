-- Predominant biome per municipality code with unmatched codes flagged (reference for municipality_biome_attach).
WITH m AS (
    SELECT DISTINCT CAST(regexp_replace(CD_MUN, '^\s+|\s+$', '', 'g') AS BIGINT) AS codigo_ibge
    FROM soil_carbon_wide
    WHERE regexp_full_match(regexp_replace(CD_MUN, '^\s+|\s+$', '', 'g'), '[0-9]{7}')
)
SELECT coalesce(m.codigo_ibge, b.codigo_ibge) AS codigo_ibge, b.bioma,
       CASE WHEN m.codigo_ibge IS NOT NULL AND b.codigo_ibge IS NOT NULL THEN 'ok'
            WHEN m.codigo_ibge IS NOT NULL THEN 'sem_bioma' ELSE 'codigo_orfao' END AS situacao
FROM m FULL OUTER JOIN predominant_biome b ON m.codigo_ibge = b.codigo_ibge
