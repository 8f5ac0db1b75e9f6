-- Municipalities and percent per 2019 -> 2024 change class (reference for soil_change_distribution).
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
), c AS (
    SELECT CASE WHEN carbon_2019 > 0 THEN 100.0 * (carbon_2024 - carbon_2019) / carbon_2019 END AS pct
    FROM ranked WHERE rn = 1
), k AS (
    SELECT CASE WHEN pct IS NULL THEN 'nao_calculavel' WHEN pct > 1 THEN 'aumento'
                WHEN pct < -1 THEN 'reducao' ELSE 'estavel' END AS classe
    FROM c
), g AS (SELECT classe, count(*) AS municipios FROM k GROUP BY classe)
SELECT classe, municipios, 100.0 * municipios / sum(municipios) OVER () AS pct FROM g
