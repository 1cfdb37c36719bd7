-- uses: wind_hours
WITH clock AS (
    SELECT curve_key, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM wind_hours GROUP BY curve_key
)
SELECT curve_key, last_day(hour_start) AS month_end, coalesce(sum(mwh), 0) AS mwh
FROM clock LEFT JOIN wind_hours USING (curve_key, hour_start)
GROUP BY ALL
