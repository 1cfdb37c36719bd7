-- uses: forward_quotes_decoded
WITH priced AS (
    SELECT contract, contract_type, strip, trade_date, avg(settlement_price) AS price,
           dense_rank() OVER (PARTITION BY contract, contract_type ORDER BY trade_date) AS day_number
    FROM forward_quotes_decoded
    WHERE contract_type IN ('Daily', 'Monthly') AND strip IS NOT NULL AND settlement_price IS NOT NULL
    GROUP BY contract, contract_type, strip, trade_date
)
SELECT contract, contract_type, today.trade_date,
       if(contract_type = 'Daily', strip - today.trade_date, datediff('month', today.trade_date, strip))::INT AS tenor,
       avg(today.price - before.price) AS change
FROM priced today JOIN priced before USING (contract, contract_type, strip)
WHERE before.day_number = today.day_number - 1
GROUP BY ALL
