-- uses: forward_quotes_decoded
SELECT 'Current' AS lbl, * FROM forward_quotes_decoded
WHERE strip = last_day(trade_date) + 1 AND trade_date > DATE '2017-01-01'
