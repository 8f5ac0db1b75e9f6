-- The 20 largest soil carbon losses and gains 2019 -> 2024 (reference for largest_carbon_losses).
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
), c AS (
    SELECT codigo_ibge, c2024 - c2019 AS variacao_t_ha,
           CASE WHEN c2019 > 0 THEN 100.0 * (c2024 - c2019) / c2019 END AS variacao_pct
    FROM m WHERE c2024 - c2019 IS NOT NULL
), p AS (
    SELECT 'perda' AS sentido, CAST(row_number() OVER (ORDER BY variacao_t_ha, codigo_ibge) AS INTEGER) AS posicao,
           codigo_ibge, variacao_t_ha, variacao_pct FROM c
), g AS (
    SELECT 'ganho' AS sentido, CAST(row_number() OVER (ORDER BY variacao_t_ha DESC, codigo_ibge) AS INTEGER) AS posicao,
           codigo_ibge, variacao_t_ha, variacao_pct FROM c
)
SELECT * FROM p WHERE posicao <= 20
UNION ALL
SELECT * FROM g WHERE posicao <= 20
