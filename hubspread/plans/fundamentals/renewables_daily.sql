-- uses: renewable_actuals
WITH steps AS (
    SELECT series_type, start_time::DATE AS day, system_wide,
           CASE WHEN count(system_wide) OVER recent = 15 THEN avg(system_wide) OVER recent END AS smoothed
    FROM renewable_actuals
    WINDOW recent AS (PARTITION BY series_type ORDER BY start_time ROWS 14 PRECEDING)
),
days AS (SELECT series_type, day, avg(system_wide) AS mw, avg(smoothed) AS smoothed FROM steps GROUP BY ALL)
SELECT day, wind.mw AS wind_rt, wind.smoothed AS wind_ma15, solar.mw AS solar_rt, solar.smoothed AS solar_ma15
FROM days wind JOIN days solar USING (day)
WHERE wind.series_type = 'WindPowerActuals' AND solar.series_type = 'SolarPowerActuals'
  AND wind.smoothed IS NOT NULL AND solar.smoothed IS NOT NULL
