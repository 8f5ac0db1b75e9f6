-- Frequency of each exact value of the categorical emission columns (reference for emission_value_counts).
SELECT 'setor_de_emissao' AS coluna, setor_de_emissao AS valor, count(*) AS linhas FROM emission_rows GROUP BY 2
UNION ALL SELECT 'bioma', bioma, count(*) FROM emission_rows GROUP BY 2
UNION ALL SELECT 'estado', estado, count(*) FROM emission_rows GROUP BY 2
UNION ALL SELECT 'atividade_geral', atividade_geral, count(*) FROM emission_rows GROUP BY 2
UNION ALL SELECT 'recorte', recorte, count(*) FROM emission_rows GROUP BY 2
UNION ALL SELECT 'gas', gas, count(*) FROM emission_rows GROUP BY 2
