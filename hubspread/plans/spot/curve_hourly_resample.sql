-- uses: market_prices
WITH times AS (
    SELECT curve_id, date_trunc('hour', start_time) AS hour_start, start_time, avg(value) AS price
    FROM market_prices WHERE market_type = 'RTM' GROUP BY ALL
),
clock AS (
    SELECT curve_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM times GROUP BY curve_id
)
SELECT curve_id, hour_start, avg(price) AS price, count(price) AS time_count
FROM clock LEFT JOIN times USING (curve_id, hour_start)
GROUP BY ALL
