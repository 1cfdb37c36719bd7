-- uses: forward_quotes_decoded
SELECT contract, trade_date, strip, avg(settlement_price) AS price
FROM forward_quotes_decoded
WHERE contract IS NOT NULL AND contract_type = 'Monthly' AND strip = last_day(trade_date) + 1
GROUP BY ALL
