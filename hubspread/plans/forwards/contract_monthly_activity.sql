-- uses: forward_quotes_decoded
SELECT contract, date_trunc('month', trade_date)::DATE AS month, count(*) AS quotes
FROM forward_quotes_decoded
WHERE contract IS NOT NULL
GROUP BY ALL
