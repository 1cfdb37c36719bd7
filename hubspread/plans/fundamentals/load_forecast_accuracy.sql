-- uses: series_values, load_zones
WITH loads AS (SELECT series_id, start_time, loaded_at, avg(value) AS mw FROM series_values GROUP BY ALL),
actuals AS (
    SELECT zone, start_time, mw AS actual FROM loads JOIN load_zones ON series_id = actual_id
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY zone, start_time)
),
forecasts AS (
    SELECT zone, start_time, mw AS forecast FROM loads JOIN load_zones ON series_id = forecast_id
    WHERE loaded_at < start_time
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY zone, start_time)
)
SELECT zone, (hour(start_time) + 1)::INT AS hour_ending, count(*) AS pairs,
       avg(actual - forecast) AS bias, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) ** 2)) AS rmse,
       avg(abs(actual - forecast) / abs(nullif(actual, 0))) AS mape
FROM actuals JOIN forecasts USING (zone, start_time)
GROUP BY ALL
