-- uses: wind_forecast
SELECT reference_date, target_time,
       avg(value) FILTER (curve_key = 'w1nor') AS north,
       avg(value) FILTER (curve_key = 'w2sou') AS south,
       avg(value) FILTER (curve_key = 'w3wes') AS west,
       avg(value) FILTER (curve_key = 'w4tot') AS total
FROM wind_forecast
WHERE COLUMNS(*) IS NOT NULL AND curve_key IN ('w1nor', 'w2sou', 'w3wes', 'w4tot')
GROUP BY ALL
