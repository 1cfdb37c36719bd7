-- Each futures curve's mean price on each of its trade dates.
SELECT curve_id, trade_date, avg(if(isnan(settlement_price), NULL, settlement_price)) AS price
FROM forward_prices
GROUP BY ALL
