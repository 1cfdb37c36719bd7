-- uses: forward_quotes_decoded
WITH quoted AS (
    SELECT commodity, contract, exchange, count(*) AS quotes FROM forward_quotes_decoded
    WHERE commodity IS NOT NULL AND contract IS NOT NULL AND exchange IS NOT NULL GROUP BY ALL
)
SELECT commodity, contract, exchange, quotes, count(contract_imports.contract) AS entries
FROM quoted LEFT JOIN contract_imports USING (commodity, contract, exchange)
GROUP BY ALL
