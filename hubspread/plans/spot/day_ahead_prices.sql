-- uses: market_prices
SELECT start_time,
       avg(value) FILTER (settlement_point = 'HB_NORTH') AS north_da,
       avg(value) FILTER (settlement_point = 'HB_WEST') AS west_da,
       avg(value) FILTER (settlement_point = 'HB_SOUTH') AS south_da,
       avg(value) FILTER (settlement_point = 'HB_HOUSTON') AS houston_da
FROM market_prices
WHERE market_type = 'DAM' AND settlement_point LIKE 'HB_%'
GROUP BY start_time
