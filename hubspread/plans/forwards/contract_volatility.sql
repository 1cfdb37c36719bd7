-- uses: contract_prices
WITH priced AS (SELECT * FROM contract_prices WHERE price > 0 AND strip >= trade_date)
SELECT today.contract, datediff('month', today.trade_date, today.strip)::INT AS months_left,
       count(*) AS "returns", stddev_samp(ln(today.price / before.price)) * sqrt(252) AS volatility
FROM priced today
ASOF JOIN priced before
  ON before.contract = today.contract AND before.strip = today.strip AND today.trade_date > before.trade_date
WHERE today.trade_date - before.trade_date <= 4
GROUP BY ALL
