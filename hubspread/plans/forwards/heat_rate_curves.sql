-- uses: forward_quotes_decoded
SELECT 'ICE-NGX' AS curve_source, 'ERCOT' AS market, 'Current' AS lbl, *
FROM forward_quotes_decoded
WHERE contract IN ('XPR', 'XQH')
