-- Rows, exact distinct values, nulls and value range per file and key column
-- (reference for emission_cardinality_profile).
WITH k AS (
    SELECT arquivo, setor_de_emissao, categoria_emissora, sub_categoria_emissora, produto_ou_sistema,
           detalhamento, recorte, atividade_geral, bioma, emissao_remocao_bunker, gas, municipio, estado
    FROM emission_rows
), long AS (
    SELECT arquivo, coluna, valor FROM k UNPIVOT INCLUDE NULLS (valor FOR coluna IN (
        setor_de_emissao, categoria_emissora, sub_categoria_emissora, produto_ou_sistema, detalhamento, recorte,
        atividade_geral, bioma, emissao_remocao_bunker, gas, municipio, estado))
)
SELECT arquivo, coluna, count(*) AS linhas, count(DISTINCT valor) AS distintos,
       count(*) FILTER (WHERE valor IS NULL) AS nulos, min(valor) AS minimo, max(valor) AS maximo
FROM long GROUP BY arquivo, coluna
