-- Declared rain flag against measured rain > 0 with margins (reference for rain_flag_crosstab).
WITH d AS (
    SELECT CASE choveu WHEN 'sim' THEN 1 WHEN 'nao' THEN 0 END AS choveu_flag,
           coalesce(precipitacao_total_mm > 0, false) AS chuva_positiva
    FROM station_daily
)
SELECT choveu_flag, chuva_positiva, false AS margem_flag, false AS margem_chuva, count(*) AS linhas
FROM d GROUP BY 1, 2
UNION ALL SELECT choveu_flag, NULL, false, true, count(*) FROM d GROUP BY 1
UNION ALL SELECT NULL, chuva_positiva, true, false, count(*) FROM d GROUP BY 2
UNION ALL SELECT NULL, NULL, true, true, count(*) FROM d
