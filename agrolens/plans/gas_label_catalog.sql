-- Distinct gas labels split into methodology, metric and unit (reference for gas_label_catalog).
SELECT gas,
       CASE WHEN regexp_full_match(gas, 'CO2e \(t\) (GWP|GTP)-(AR[0-9]+)')
            THEN regexp_extract(gas, 'CO2e \(t\) (GWP|GTP)-(AR[0-9]+)', 2) END AS metodologia,
       CASE WHEN regexp_full_match(gas, 'CO2e \(t\) (GWP|GTP)-(AR[0-9]+)')
            THEN regexp_extract(gas, 'CO2e \(t\) (GWP|GTP)-(AR[0-9]+)', 1)
            WHEN regexp_full_match(gas, '([A-Z][A-Za-z0-9]*) \(t\)')
            THEN regexp_extract(gas, '([A-Z][A-Za-z0-9]*) \(t\)', 1) END AS metrica,
       CASE WHEN regexp_full_match(gas, 'CO2e \(t\) (GWP|GTP)-(AR[0-9]+)') THEN 'tCO2e'
            WHEN regexp_full_match(gas, '([A-Z][A-Za-z0-9]*) \(t\)') THEN 't' END AS unidade,
       count(*) AS linhas
FROM emission_rows GROUP BY gas
