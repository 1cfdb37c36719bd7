-- uses: forward_quotes_decoded
SELECT DISTINCT contract, trade_date FROM forward_quotes_decoded WHERE contract IS NOT NULL
