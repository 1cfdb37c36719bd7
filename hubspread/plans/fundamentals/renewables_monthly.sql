-- uses: renewables_daily
WITH months AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))) AS month_end
    FROM renewables_daily
)
SELECT month_end, avg(wind_rt) / 1000 AS wind_gw, avg(solar_rt) / 1000 AS solar_gw
FROM months LEFT JOIN renewables_daily ON last_day(day) = month_end
GROUP BY month_end
