-- uses: forward_quotes_decoded
WITH strips AS (
    SELECT contract, trade_date, datediff('month', trade_date, strip) AS months_ahead, avg(settlement_price) AS price
    FROM forward_quotes_decoded
    WHERE contract_type = 'Monthly' AND day(strip) = 1 AND settlement_price IS NOT NULL GROUP BY ALL
)
SELECT contract, trade_date, m1.price AS prompt_price, m2.price AS second_nearest, m3.price AS third_nearest,
       m2.price - m1.price AS spread_2, m3.price - m1.price AS spread_3
FROM strips m1 JOIN strips m2 USING (contract, trade_date) JOIN strips m3 USING (contract, trade_date)
WHERE m1.months_ahead = 1 AND m2.months_ahead = 2 AND m3.months_ahead = 3
