-- uses: market_prices
SELECT settlement_point, market_type, date_trunc('hour', start_time) AS hour_start, avg(price) AS price
FROM (
    SELECT settlement_point, market_type, start_time, avg(value) AS price
    FROM market_prices WHERE settlement_point IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
