-- Surplus daily rows per station-date text and per whole row (reference for daily_duplicate_report).
WITH k AS (SELECT count(*) AS n FROM station_daily GROUP BY codigo_wmo, data),
     r AS (SELECT *, count(*) AS n FROM station_daily GROUP BY ALL)
SELECT 'chave' AS tipo, n AS multiplicidade, count(*) AS grupos, count(*) * (n - 1) AS excedentes
FROM k WHERE n >= 2 GROUP BY n
UNION ALL
SELECT 'linha', n, count(*), count(*) * (n - 1) FROM r WHERE n >= 2 GROUP BY n
