-- Missing count and percent per column of the wide soil file (reference for soil_null_profile).
WITH s AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE coalesce(carbon_2019, carbon_2020, carbon_2021, carbon_2022, carbon_2023,
                                           carbon_2024) IS NULL) AS sem,
           count(*) FILTER (WHERE CD_MUN IS NULL OR regexp_replace(CD_MUN, '^\s+|\s+$', '', 'g') = '') AS c1,
           count(*) FILTER (WHERE NM_MUN IS NULL OR regexp_replace(NM_MUN, '^\s+|\s+$', '', 'g') = '') AS c2,
           count(*) FILTER (WHERE SIGLA_UF IS NULL OR regexp_replace(SIGLA_UF, '^\s+|\s+$', '', 'g') = '') AS c3,
           count(*) FILTER (WHERE SIGLA_RG IS NULL OR regexp_replace(SIGLA_RG, '^\s+|\s+$', '', 'g') = '') AS c4,
           count(*) FILTER (WHERE AREA_KM2 IS NULL) AS c5,
           count(*) FILTER (WHERE carbon_2019 IS NULL) AS c6,
           count(*) FILTER (WHERE carbon_2020 IS NULL) AS c7,
           count(*) FILTER (WHERE carbon_2021 IS NULL) AS c8,
           count(*) FILTER (WHERE carbon_2022 IS NULL) AS c9,
           count(*) FILTER (WHERE carbon_2023 IS NULL) AS c10,
           count(*) FILTER (WHERE carbon_2024 IS NULL) AS c11
    FROM soil_carbon_wide
), u AS (
    SELECT 'CD_MUN' AS coluna, c1 AS nulos, n, sem FROM s UNION ALL SELECT 'NM_MUN', c2, n, sem FROM s
    UNION ALL SELECT 'SIGLA_UF', c3, n, sem FROM s UNION ALL SELECT 'SIGLA_RG', c4, n, sem FROM s
    UNION ALL SELECT 'AREA_KM2', c5, n, sem FROM s UNION ALL SELECT 'carbon_2019', c6, n, sem FROM s
    UNION ALL SELECT 'carbon_2020', c7, n, sem FROM s UNION ALL SELECT 'carbon_2021', c8, n, sem FROM s
    UNION ALL SELECT 'carbon_2022', c9, n, sem FROM s UNION ALL SELECT 'carbon_2023', c10, n, sem FROM s
    UNION ALL SELECT 'carbon_2024', c11, n, sem FROM s
)
SELECT coluna, nulos, CASE WHEN n > 0 THEN 100.0 * nulos / n END AS pct_nulos, sem AS linhas_sem_carbono FROM u
