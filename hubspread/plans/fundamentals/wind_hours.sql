SELECT curve_key, date_trunc('hour', target_time) AS hour_start, avg(mw) AS mwh
FROM (
    SELECT curve_key, target_time, avg(value::DOUBLE) AS mw FROM lake_curves WHERE feed = 'wind_actual' GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
