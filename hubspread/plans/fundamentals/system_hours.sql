-- uses: readings
SELECT date_trunc('hour', start_time) AS hour_start,
       avg(reading) FILTER (series_id = 123) AS load_mw,
       avg(reading) FILTER (series_id = 22) AS wind_mw,
       avg(reading) FILTER (series_id = 106) AS solar_mw
FROM readings
WHERE series_id IN (123, 22, 106)
GROUP BY ALL
