-- Missing and uncaptured-marker counts per daily column (reference for daily_null_profile).
WITH p AS (
    SELECT 'arquivo' AS coluna, count(*) FILTER (WHERE arquivo IS NULL OR regexp_replace(arquivo, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE arquivo = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'codigo_wmo' AS coluna, count(*) FILTER (WHERE codigo_wmo IS NULL OR regexp_replace(codigo_wmo, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE codigo_wmo = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'uf' AS coluna, count(*) FILTER (WHERE uf IS NULL OR regexp_replace(uf, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE uf = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'regiao' AS coluna, count(*) FILTER (WHERE regiao IS NULL OR regexp_replace(regiao, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE regiao = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'data' AS coluna, count(*) FILTER (WHERE data IS NULL OR regexp_replace(data, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE data = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'horas_observadas' AS coluna, count(*) FILTER (WHERE horas_observadas IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'latitude' AS coluna, count(*) FILTER (WHERE latitude IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'longitude' AS coluna, count(*) FILTER (WHERE longitude IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'altitude_m' AS coluna, count(*) FILTER (WHERE altitude_m IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'precipitacao_total_mm' AS coluna, count(*) FILTER (WHERE precipitacao_total_mm IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'temperatura_media_c' AS coluna, count(*) FILTER (WHERE temperatura_media_c IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'temperatura_maxima_c' AS coluna, count(*) FILTER (WHERE temperatura_maxima_c IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'temperatura_minima_c' AS coluna, count(*) FILTER (WHERE temperatura_minima_c IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'ponto_orvalho_medio_c' AS coluna, count(*) FILTER (WHERE ponto_orvalho_medio_c IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'umidade_media_pct' AS coluna, count(*) FILTER (WHERE umidade_media_pct IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'umidade_max_pct' AS coluna, count(*) FILTER (WHERE umidade_max_pct IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'umidade_min_pct' AS coluna, count(*) FILTER (WHERE umidade_min_pct IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'radiacao_total_kj_m2' AS coluna, count(*) FILTER (WHERE radiacao_total_kj_m2 IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'radiacao_total_mj_m2' AS coluna, count(*) FILTER (WHERE radiacao_total_mj_m2 IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'rajada_maxima_ms' AS coluna, count(*) FILTER (WHERE rajada_maxima_ms IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'velocidade_vento_media_ms' AS coluna, count(*) FILTER (WHERE velocidade_vento_media_ms IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'completude_pct' AS coluna, count(*) FILTER (WHERE completude_pct IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'amplitude_termica_c' AS coluna, count(*) FILTER (WHERE amplitude_termica_c IS NULL) AS nulos, CAST(0 AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'classe_chuva' AS coluna, count(*) FILTER (WHERE classe_chuva IS NULL OR regexp_replace(classe_chuva, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE classe_chuva = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'classe_vento' AS coluna, count(*) FILTER (WHERE classe_vento IS NULL OR regexp_replace(classe_vento, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE classe_vento = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'status_dados' AS coluna, count(*) FILTER (WHERE status_dados IS NULL OR regexp_replace(status_dados, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE status_dados = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'choveu' AS coluna, count(*) FILTER (WHERE choveu IS NULL OR regexp_replace(choveu, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE choveu = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'chuva_forte' AS coluna, count(*) FILTER (WHERE chuva_forte IS NULL OR regexp_replace(chuva_forte, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE chuva_forte = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'temperatura_extrema_alta' AS coluna, count(*) FILTER (WHERE temperatura_extrema_alta IS NULL OR regexp_replace(temperatura_extrema_alta, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE temperatura_extrema_alta = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'temperatura_extrema_baixa' AS coluna, count(*) FILTER (WHERE temperatura_extrema_baixa IS NULL OR regexp_replace(temperatura_extrema_baixa, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE temperatura_extrema_baixa = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'ventania_extrema' AS coluna, count(*) FILTER (WHERE ventania_extrema IS NULL OR regexp_replace(ventania_extrema, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE ventania_extrema = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'vento_forte' AS coluna, count(*) FILTER (WHERE vento_forte IS NULL OR regexp_replace(vento_forte, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE vento_forte = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'umidade_muito_alta' AS coluna, count(*) FILTER (WHERE umidade_muito_alta IS NULL OR regexp_replace(umidade_muito_alta, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE umidade_muito_alta = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
    UNION ALL
    SELECT 'umidade_baixa' AS coluna, count(*) FILTER (WHERE umidade_baixa IS NULL OR regexp_replace(umidade_baixa, '^\s+|\s+$', '', 'g') = '') AS nulos, CAST(count(*) FILTER (WHERE umidade_baixa = 'dados_nao_captados') AS BIGINT) AS nao_captados, count(*) AS n FROM station_daily
)
SELECT coluna, nulos, 100.0 * nulos / n AS pct_nulos, nao_captados FROM p
