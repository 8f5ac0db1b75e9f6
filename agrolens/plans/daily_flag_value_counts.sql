-- Frequency of each value of the daily flag and class columns (reference for daily_flag_value_counts).
SELECT 'classe_chuva' AS coluna, classe_chuva AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'classe_vento' AS coluna, classe_vento AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'status_dados' AS coluna, status_dados AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'choveu' AS coluna, choveu AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'chuva_forte' AS coluna, chuva_forte AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'temperatura_extrema_alta' AS coluna, temperatura_extrema_alta AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'temperatura_extrema_baixa' AS coluna, temperatura_extrema_baixa AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'ventania_extrema' AS coluna, ventania_extrema AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'vento_forte' AS coluna, vento_forte AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'umidade_muito_alta' AS coluna, umidade_muito_alta AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
UNION ALL SELECT 'umidade_baixa' AS coluna, umidade_baixa AS valor, count(*) AS linhas FROM station_daily GROUP BY 2
