-- uses: forward_quotes_decoded
SELECT contract, curve_id, trade_date, expiration_date, settlement_price
FROM forward_quotes_decoded
WHERE contract IS NOT NULL AND expiration_date - trade_date BETWEEN 0 AND 7
