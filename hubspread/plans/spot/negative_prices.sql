-- uses: market_prices
SELECT * FROM market_prices WHERE value < 0
