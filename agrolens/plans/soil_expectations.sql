-- Rule violations on the curated soil table (reference for soil_expectations).
WITH t AS (
    SELECT DISTINCT
        regexp_replace(CD_MUN, '^\s+|\s+$', '', 'g') AS CD_MUN,
        regexp_replace(NM_MUN, '^\s+|\s+$', '', 'g') AS NM_MUN,
        regexp_replace(SIGLA_UF, '^\s+|\s+$', '', 'g') AS SIGLA_UF,
        regexp_replace(SIGLA_RG, '^\s+|\s+$', '', 'g') AS SIGLA_RG,
        AREA_KM2, carbon_2019, carbon_2020, carbon_2021, carbon_2022, carbon_2023, carbon_2024
    FROM soil_carbon_wide
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CD_MUN
        ORDER BY ((carbon_2019 IS NOT NULL)::INT + (carbon_2020 IS NOT NULL)::INT + (carbon_2021 IS NOT NULL)::INT
                  + (carbon_2022 IS NOT NULL)::INT + (carbon_2023 IS NOT NULL)::INT
                  + (carbon_2024 IS NOT NULL)::INT) DESC,
                 NM_MUN NULLS FIRST, SIGLA_UF NULLS FIRST, SIGLA_RG NULLS FIRST, AREA_KM2 NULLS FIRST,
                 carbon_2019 NULLS FIRST, carbon_2020 NULLS FIRST, carbon_2021 NULLS FIRST,
                 carbon_2022 NULLS FIRST, carbon_2023 NULLS FIRST, carbon_2024 NULLS FIRST) AS rn
    FROM t WHERE regexp_full_match(CD_MUN, '[0-9]{7}')
), m AS (
    SELECT CAST(CD_MUN AS INTEGER) AS codigo_ibge, SIGLA_UF AS uf,
           CASE SIGLA_RG WHEN 'N' THEN 'Norte' WHEN 'NE' THEN 'Nordeste' WHEN 'SE' THEN 'Sudeste'
                         WHEN 'S' THEN 'Sul' WHEN 'CO' THEN 'Centro-Oeste' ELSE SIGLA_RG END AS regiao,
           carbon_2019 AS c2019, carbon_2020 AS c2020, carbon_2021 AS c2021, carbon_2022 AS c2022,
           carbon_2023 AS c2023, carbon_2024 AS c2024
    FROM ranked WHERE rn = 1
), l AS (
    UNPIVOT (SELECT codigo_ibge, regiao, c2019 AS "2019", c2020 AS "2020", c2021 AS "2021", c2022 AS "2022",
                    c2023 AS "2023", c2024 AS "2024" FROM m)
    ON "2019", "2020", "2021", "2022", "2023", "2024" INTO NAME ano VALUE carbono
), curated AS (
    SELECT m.codigo_ibge, m.regiao, y.ano, l.carbono
    FROM m CROSS JOIN (SELECT unnest(range(2019, 2025)) AS ano) y
    LEFT JOIN l ON l.codigo_ibge = m.codigo_ibge AND CAST(l.ano AS INTEGER) = y.ano
), per_code AS (SELECT codigo_ibge, count(*) AS n FROM curated GROUP BY codigo_ibge),
r AS (
    SELECT 'codigo_nao_nulo' AS regra, count(*) FILTER (WHERE codigo_ibge IS NULL) AS violacoes FROM curated
    UNION ALL SELECT 'chave_unica', count(*) - count(DISTINCT (codigo_ibge, ano)) FROM curated
    UNION ALL SELECT 'anos_2019_2024', count(*) FILTER (WHERE ano NOT BETWEEN 2019 AND 2024) FROM curated
    UNION ALL SELECT 'carbono_nao_negativo', count(*) FILTER (WHERE carbono < 0) FROM curated
    UNION ALL SELECT 'regiao_conhecida',
        count(*) FILTER (WHERE regiao IS NULL OR regiao NOT IN ('Norte', 'Nordeste', 'Sudeste', 'Sul', 'Centro-Oeste'))
        FROM curated
    UNION ALL SELECT 'status_valido',
        count(*) FILTER (WHERE (CASE WHEN carbono IS NOT NULL THEN 'disponivel' ELSE 'dados_nao_captados' END)
                               NOT IN ('disponivel', 'dados_nao_captados'))
        FROM curated
    UNION ALL SELECT 'seis_anos', count(*) FILTER (WHERE n <> 6) FROM per_code
)
SELECT regra, violacoes, violacoes = 0 AS ok FROM r
