-- uses: time_prices
SELECT curve_id, month, count(*) AS prices, arg_min(price, start_time) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, start_time) AS close_price, max(abs(step)) AS largest_step
FROM (
    SELECT *, date_trunc('month', start_time)::DATE AS month,
           price - lag(price) OVER (PARTITION BY curve_id, month ORDER BY start_time) AS step
    FROM time_prices
)
GROUP BY ALL
