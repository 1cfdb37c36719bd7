-- uses: wind_forecast
WITH actuals AS (
    SELECT curve_key, target_time, avg(value::DOUBLE) AS actual FROM lake_curves WHERE feed = 'wind_actual' GROUP BY ALL
),
forecasts AS (SELECT curve_key, reference_date, target_time, avg(value) AS forecast FROM wind_forecast GROUP BY ALL)
SELECT curve_key, (target_time::DATE - reference_date)::INT AS days_ahead, count(*) AS pairs,
       avg(actual - forecast) AS bias, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ** 2)) AS rmse
FROM actuals JOIN forecasts USING (curve_key, target_time)
WHERE reference_date IS NOT NULL AND actual - forecast IS NOT NULL
GROUP BY ALL
