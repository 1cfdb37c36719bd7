-- uses: forward_quotes_decoded
SELECT trade_date, strip, settlement_price, contract
FROM forward_quotes_decoded
WHERE contract IN ('END', 'NED', 'FSP', 'TPO', 'XPC', 'XPD')
