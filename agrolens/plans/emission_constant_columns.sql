-- Columns of the soy GWP-AR6 extract holding one value or only nulls (reference for emission_constant_columns).
WITH soy AS (
    SELECT * FROM emission_rows
    WHERE regexp_replace(produto_ou_sistema, '^\s+|\s+$', '', 'g') = 'Soja' AND gas = 'CO2e (t) GWP-AR6'
), p AS (
    SELECT 'arquivo' AS coluna, min(arquivo) AS mn, max(arquivo) AS mx, count(arquivo) AS nn FROM soy
    UNION ALL
    SELECT 'setor_de_emissao' AS coluna, min(setor_de_emissao) AS mn, max(setor_de_emissao) AS mx, count(setor_de_emissao) AS nn FROM soy
    UNION ALL
    SELECT 'categoria_emissora' AS coluna, min(categoria_emissora) AS mn, max(categoria_emissora) AS mx, count(categoria_emissora) AS nn FROM soy
    UNION ALL
    SELECT 'sub_categoria_emissora' AS coluna, min(sub_categoria_emissora) AS mn, max(sub_categoria_emissora) AS mx, count(sub_categoria_emissora) AS nn FROM soy
    UNION ALL
    SELECT 'produto_ou_sistema' AS coluna, min(produto_ou_sistema) AS mn, max(produto_ou_sistema) AS mx, count(produto_ou_sistema) AS nn FROM soy
    UNION ALL
    SELECT 'detalhamento' AS coluna, min(detalhamento) AS mn, max(detalhamento) AS mx, count(detalhamento) AS nn FROM soy
    UNION ALL
    SELECT 'recorte' AS coluna, min(recorte) AS mn, max(recorte) AS mx, count(recorte) AS nn FROM soy
    UNION ALL
    SELECT 'atividade_geral' AS coluna, min(atividade_geral) AS mn, max(atividade_geral) AS mx, count(atividade_geral) AS nn FROM soy
    UNION ALL
    SELECT 'bioma' AS coluna, min(bioma) AS mn, max(bioma) AS mx, count(bioma) AS nn FROM soy
    UNION ALL
    SELECT 'emissao_remocao_bunker' AS coluna, min(emissao_remocao_bunker) AS mn, max(emissao_remocao_bunker) AS mx, count(emissao_remocao_bunker) AS nn FROM soy
    UNION ALL
    SELECT 'gas' AS coluna, min(gas) AS mn, max(gas) AS mx, count(gas) AS nn FROM soy
    UNION ALL
    SELECT 'municipio' AS coluna, min(municipio) AS mn, max(municipio) AS mx, count(municipio) AS nn FROM soy
    UNION ALL
    SELECT 'estado' AS coluna, min(estado) AS mn, max(estado) AS mx, count(estado) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1970' AS coluna, min(ano_1970) AS mn, max(ano_1970) AS mx, count(ano_1970) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1971' AS coluna, min(ano_1971) AS mn, max(ano_1971) AS mx, count(ano_1971) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1972' AS coluna, min(ano_1972) AS mn, max(ano_1972) AS mx, count(ano_1972) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1973' AS coluna, min(ano_1973) AS mn, max(ano_1973) AS mx, count(ano_1973) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1974' AS coluna, min(ano_1974) AS mn, max(ano_1974) AS mx, count(ano_1974) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1975' AS coluna, min(ano_1975) AS mn, max(ano_1975) AS mx, count(ano_1975) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1976' AS coluna, min(ano_1976) AS mn, max(ano_1976) AS mx, count(ano_1976) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1977' AS coluna, min(ano_1977) AS mn, max(ano_1977) AS mx, count(ano_1977) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1978' AS coluna, min(ano_1978) AS mn, max(ano_1978) AS mx, count(ano_1978) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1979' AS coluna, min(ano_1979) AS mn, max(ano_1979) AS mx, count(ano_1979) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1980' AS coluna, min(ano_1980) AS mn, max(ano_1980) AS mx, count(ano_1980) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1981' AS coluna, min(ano_1981) AS mn, max(ano_1981) AS mx, count(ano_1981) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1982' AS coluna, min(ano_1982) AS mn, max(ano_1982) AS mx, count(ano_1982) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1983' AS coluna, min(ano_1983) AS mn, max(ano_1983) AS mx, count(ano_1983) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1984' AS coluna, min(ano_1984) AS mn, max(ano_1984) AS mx, count(ano_1984) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1985' AS coluna, min(ano_1985) AS mn, max(ano_1985) AS mx, count(ano_1985) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1986' AS coluna, min(ano_1986) AS mn, max(ano_1986) AS mx, count(ano_1986) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1987' AS coluna, min(ano_1987) AS mn, max(ano_1987) AS mx, count(ano_1987) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1988' AS coluna, min(ano_1988) AS mn, max(ano_1988) AS mx, count(ano_1988) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1989' AS coluna, min(ano_1989) AS mn, max(ano_1989) AS mx, count(ano_1989) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1990' AS coluna, min(ano_1990) AS mn, max(ano_1990) AS mx, count(ano_1990) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1991' AS coluna, min(ano_1991) AS mn, max(ano_1991) AS mx, count(ano_1991) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1992' AS coluna, min(ano_1992) AS mn, max(ano_1992) AS mx, count(ano_1992) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1993' AS coluna, min(ano_1993) AS mn, max(ano_1993) AS mx, count(ano_1993) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1994' AS coluna, min(ano_1994) AS mn, max(ano_1994) AS mx, count(ano_1994) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1995' AS coluna, min(ano_1995) AS mn, max(ano_1995) AS mx, count(ano_1995) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1996' AS coluna, min(ano_1996) AS mn, max(ano_1996) AS mx, count(ano_1996) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1997' AS coluna, min(ano_1997) AS mn, max(ano_1997) AS mx, count(ano_1997) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1998' AS coluna, min(ano_1998) AS mn, max(ano_1998) AS mx, count(ano_1998) AS nn FROM soy
    UNION ALL
    SELECT 'ano_1999' AS coluna, min(ano_1999) AS mn, max(ano_1999) AS mx, count(ano_1999) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2000' AS coluna, min(ano_2000) AS mn, max(ano_2000) AS mx, count(ano_2000) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2001' AS coluna, min(ano_2001) AS mn, max(ano_2001) AS mx, count(ano_2001) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2002' AS coluna, min(ano_2002) AS mn, max(ano_2002) AS mx, count(ano_2002) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2003' AS coluna, min(ano_2003) AS mn, max(ano_2003) AS mx, count(ano_2003) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2004' AS coluna, min(ano_2004) AS mn, max(ano_2004) AS mx, count(ano_2004) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2005' AS coluna, min(ano_2005) AS mn, max(ano_2005) AS mx, count(ano_2005) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2006' AS coluna, min(ano_2006) AS mn, max(ano_2006) AS mx, count(ano_2006) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2007' AS coluna, min(ano_2007) AS mn, max(ano_2007) AS mx, count(ano_2007) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2008' AS coluna, min(ano_2008) AS mn, max(ano_2008) AS mx, count(ano_2008) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2009' AS coluna, min(ano_2009) AS mn, max(ano_2009) AS mx, count(ano_2009) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2010' AS coluna, min(ano_2010) AS mn, max(ano_2010) AS mx, count(ano_2010) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2011' AS coluna, min(ano_2011) AS mn, max(ano_2011) AS mx, count(ano_2011) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2012' AS coluna, min(ano_2012) AS mn, max(ano_2012) AS mx, count(ano_2012) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2013' AS coluna, min(ano_2013) AS mn, max(ano_2013) AS mx, count(ano_2013) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2014' AS coluna, min(ano_2014) AS mn, max(ano_2014) AS mx, count(ano_2014) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2015' AS coluna, min(ano_2015) AS mn, max(ano_2015) AS mx, count(ano_2015) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2016' AS coluna, min(ano_2016) AS mn, max(ano_2016) AS mx, count(ano_2016) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2017' AS coluna, min(ano_2017) AS mn, max(ano_2017) AS mx, count(ano_2017) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2018' AS coluna, min(ano_2018) AS mn, max(ano_2018) AS mx, count(ano_2018) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2019' AS coluna, min(ano_2019) AS mn, max(ano_2019) AS mx, count(ano_2019) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2020' AS coluna, min(ano_2020) AS mn, max(ano_2020) AS mx, count(ano_2020) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2021' AS coluna, min(ano_2021) AS mn, max(ano_2021) AS mx, count(ano_2021) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2022' AS coluna, min(ano_2022) AS mn, max(ano_2022) AS mx, count(ano_2022) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2023' AS coluna, min(ano_2023) AS mn, max(ano_2023) AS mx, count(ano_2023) AS nn FROM soy
    UNION ALL
    SELECT 'ano_2024' AS coluna, min(ano_2024) AS mn, max(ano_2024) AS mx, count(ano_2024) AS nn FROM soy
)
SELECT coluna, CASE WHEN nn > 0 THEN mn END AS valor FROM p WHERE nn = 0 OR mn = mx
