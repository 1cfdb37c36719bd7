-- uses: forward_quotes_decoded
SELECT contract, trade_date, strip, avg(settlement_price) AS price FROM forward_quotes_decoded GROUP BY ALL
