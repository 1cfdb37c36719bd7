-- uses: forward_quotes_decoded
SELECT * FROM forward_quotes_decoded
ORDER BY exchange NULLS FIRST, product NULLS FIRST, hub NULLS FIRST, commodity NULLS FIRST,
         strip NULLS FIRST, contract NULLS FIRST, trade_date
