-- uses: forward_quotes_decoded
SELECT 'ICE-NGX' AS curve_source, 'HENRYHUB' AS market, 'Current' AS lbl, *
FROM forward_quotes_decoded
WHERE product = 'NG LD1 Futures' AND hub = 'Henry' AND trade_date > DATE '2019-01-01'
ORDER BY commodity NULLS FIRST, strip NULLS FIRST, contract NULLS FIRST, trade_date
