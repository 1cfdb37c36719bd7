WITH times AS (
    SELECT curve_key, date_trunc('hour', target_time) AS hour_start, target_time, avg(value::DOUBLE) AS value
    FROM lake_curves WHERE feed = 'settlement' AND curve_key IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
clock AS (
    SELECT curve_key, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM times GROUP BY curve_key
)
SELECT curve_key, hour_start, avg(value) AS value
FROM clock LEFT JOIN times USING (curve_key, hour_start)
GROUP BY ALL
