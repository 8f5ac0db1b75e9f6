-- The 10 stations whose coordinates vary most (reference for station_coordinate_drift).
WITH p AS (
    SELECT DISTINCT codigo_wmo, latitude, longitude FROM station_daily
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), g AS (
    SELECT codigo_wmo, count(*) AS posicoes, max(latitude) - min(latitude) AS amplitude_lat,
           max(longitude) - min(longitude) AS amplitude_lon
    FROM p GROUP BY codigo_wmo HAVING count(*) > 1
)
SELECT CAST(row_number() OVER (ORDER BY amplitude_lat + amplitude_lon DESC, codigo_wmo) AS INTEGER) AS posicao,
       codigo_wmo, posicoes, amplitude_lat, amplitude_lon, amplitude_lat + amplitude_lon AS amplitude_total
FROM g ORDER BY posicao LIMIT 10
