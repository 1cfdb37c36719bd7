-- uses: contract_prices
WITH quotes AS (SELECT * FROM contract_prices WHERE trade_date > DATE '2018-01-01'),
trading_days AS (SELECT trade_date FROM quotes WHERE contract = 'END')
SELECT (strip - trade_date)::INT AS lead_days, strip AS delivery_date, contract,
       trade_date AS quote_date, price AS settlement_price
FROM quotes
WHERE contract = 'END' AND strip - trade_date BETWEEN 1 AND 28 AND strip IN (FROM trading_days)
UNION ALL
SELECT unnest(generate_series(1, 28))::INT, strip, contract, trade_date, price
FROM quotes
WHERE contract = 'NED' AND strip - trade_date = 4 AND strip NOT IN (FROM trading_days)
  AND isodow(strip) >= 6 AND strip < DATE '2023-02-08'
