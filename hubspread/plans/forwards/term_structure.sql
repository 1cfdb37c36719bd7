-- uses: forward_quotes_decoded
SELECT snapshot, trade_date, strip, settlement_price
FROM forward_quotes_decoded
JOIN (VALUES (0, DATE '2023-02-07'), (1, DATE '2023-02-03'), (2, DATE '2023-01-24'))
    snapshots (snapshot, trade_date) USING (trade_date)
WHERE contract = 'END' AND strip BETWEEN DATE '2023-02-07' AND DATE '2023-03-07'
